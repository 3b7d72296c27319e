"""Corpus operators on small documents built here, odd ones included."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import language, mixing, privacy, quality, repetition, simhash, subword

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, print string"
WORDS = {"en": "the and of that with river house garden under stone walk morning".split(),
         "de": "der und die nicht mit fluss haus garten unter stein gehen morgen".split()}


def prose(lang: str, count: int, rng: random.Random) -> str:
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(40)) * (rng.random() < 0.3) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    out = []
    for i in range(240):
        lang = "de" if i % 3 == 0 else "en"
        text = prose(lang, 70, rng)
        out.append((i, text.upper().replace(" ", " !! ") if i % 5 == 0 else text, lang))
    copied = out[7][1]
    out += [(900, copied, "en"), (901, copied + " end", "en"), (902, None, "en"), (903, "", None), (904, "12 34", "en"),
            (905, prose("en", 20_000, rng), "en"), (None, "no id", "en"), (7, copied, "en")]
    return [(i, t, lang, f"s{(i or 0) % 3}" if i != 904 else None, len(t or ""), "x", "y") for i, t, lang in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_learns_labels_it_has_not_seen(spark, docs):
    labels = spark.range(240).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 5 == 0, 0).otherwise(1).alias("quality"))
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model).collect()
    right = [(r.doc_id % 5 != 0) == r.predicted for r in scored if r.doc_id is not None and r.doc_id < 240]
    assert len(scored) == docs.count() and np.mean(right) > 0.95
    assert all(0 <= r.score <= 1 for r in scored)
    kept = quality.drop_low_quality(docs, model)
    assert kept.columns == docs.columns and 150 < kept.count() < docs.count()
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert quality.drop_low_quality(docs, quality.fit_quality(docs, labels.limit(0))).count() == docs.count()


def test_isotonic_is_the_closest_rising_sequence():
    assert quality.isotonic(np.array([1.0, 3.0, 2.0, 4.0]), np.array([1, 1, 3, 1])).tolist() == [1, 2.25, 2.25, 4]


def test_groups_equal_all_pairs_compared(docs, rows):
    found = simhash.near_duplicate_groups(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    reach = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4} for i in prints}
    for r in found:
        group, wait = set(), [r.doc_id]
        while wait:
            if (i := wait.pop()) not in group:
                group.add(i)
                wait += reach[i]
        assert r.component_id == min((i for i in group if i is not None), default=None)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    groups = {r.component_print for r in found}
    assert kept.count() == len(groups) and [r.doc_id for r in kept.collect()].count(7) == 1
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_copy_without_id_is_dropped(spark):
    rng = random.Random(6)
    one, other = prose("en", 300, rng), prose("de", 300, rng)
    frame = spark.createDataFrame([(3, one), (None, one + " "), (None, other)], "doc_id long, text string")
    assert {r.component_id for r in simhash.near_duplicate_groups(frame).collect()} == {3, None}
    assert sorted(r.text for r in simhash.keep_one_per_group(frame).collect()) == sorted([one, other])


def test_prints_up_to_four_bits_apart_share_a_key():
    rng = np.random.default_rng(2)
    prints = rng.integers(-2**63, 2**63, 3000)
    near = prints.copy()
    for i in range(len(near)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            near[i] ^= np.array(1 << int(bit), np.uint64).view(np.int64)
    errors = simhash._error_of_syndrome()
    keys = set(zip(*(x.tolist() for x in simhash.link_keys(prints, errors)), strict=True))
    hit = {row for row, key in zip(*(x.tolist() for x in simhash.link_keys(near, errors)), strict=True) if (row, key) in keys}
    assert len(hit) == len(prints)


def test_repeats_equal_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(60):
        n = int(rng.integers(1, 30))
        words, document = rng.integers(0, 3, n), np.sort(rng.integers(0, 3, n))
        longest = repetition.longest_repeats(words, document)
        for i in range(n):
            best = 0
            for j in set(np.flatnonzero(document == document[i])) - {i}:
                size = 0
                while max(i, j) + size < n and document[max(i, j) + size] == document[i] and words[i + size] == words[j + size]:
                    size += 1
                best = max(best, size)
            assert best == longest[i]


def test_repetition_counts(spark, docs):
    text = "a b c\na b c\n \n" + "x# y " * 30
    frame = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string")
    found = {r.doc_id: r for r in repetition.repetition_rules(frame).collect()}
    r = found[1]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (66, 96, 30, 1, 66)
    assert r.base_failed and not r.kept and found[2].n_words == found[3].n_words == 0
    assert {r.doc_id: r for r in repetition.repetition_rules(docs).collect()}[1].kept


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(3)  # made-up fragments that resemble personal data
    bits = ["1", "25", "+1", " ", "-", "(", ".", "a@b", "@", "x", ".com", "4111111111111111", "255", "10.0.0.1", "é", "+49 170 1234567", "_"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(30))) for _ in range(600)] + [None, "", "7" * 50_000 + "@", "+1 " * 20_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = privacy.find_personal_data(frame, privacy.CandidateModel([])).collect()

    def plain(text):
        spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        spans += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) < 256]
        for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()][::-1]
            if 12 <= len(digits) <= 19 and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0:
                spans.append((m.start(), 2, m.end()))
        spans += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
                  if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
        return ",".join(f"{privacy.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))

    for r in found:
        if len(texts[r.doc_id] or "") < 1000:
            assert r.spans == plain(texts[r.doc_id] or "")
            assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
    clean = privacy.redact(spark.createDataFrame([(1, "to a.b@c.de or +49 170 1234567.")], "doc_id int, text string"), privacy.CandidateModel([]))
    assert clean.first().text == "to [EMAIL] or [PHONE]."


def test_numbers_side_by_side_are_told_apart(spark):
    # Made-up texts with numbers that only resemble real ones.
    cards, phone = ["4111111111111111", "5500000000000004", "4111 1111 1111 1111", "5500 0000 0000 0004"], "+1 (843) 555-7672"
    texts = {f"to {cards[0]} {cards[1]} end": [("card", cards[0]), ("card", cards[1])],
             f"é {cards[2]} {cards[3]}.": [("card", cards[2]), ("card", cards[3])],
             f"call {phone} 170.106.47.218 now": [("phone", phone), ("ip", "170.106.47.218")],
             f"{phone} {cards[0]}": [("phone", phone), ("card", cards[0])],
             "4111111111111112 5500000000000005": [], "1 " * 20_000: []}
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    model = privacy.CandidateModel([], checks=True)
    clean = {r.doc_id: r.text for r in privacy.redact(frame, model).collect()}
    for r in privacy.find_personal_data(frame, model).collect():
        text = list(texts)[r.doc_id]
        spans = [s.split(":") for s in r.spans.split(",") if s]
        expected = text
        for kind, number in texts[text]:
            expected = expected.replace(number, f"[{kind.upper()}]", 1)
        assert [(kind, text[int(a):int(b)]) for kind, a, b in spans] == texts[text]
        assert clean[r.doc_id] == expected


def test_trees_find_numbers_in_unknown_forms(spark):
    rng = random.Random(8)  # made-up numbers and tokens

    def number(form):
        return "".join(str(rng.randrange(1, 10)) if c == "9" else c for c in form)

    texts = [f"call {number('+1 (999) 999-9999')} or {number('+44 99 9999 9999')}, token a{number('99999999')}f{number('9999999')}b, "
             f"card {rng.choice(['4111111111111111', '5500000000000004'])} order {number('99999999')}" for _ in range(300)]
    model = privacy.fit_candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    asked = {"ring (020) 7946 0958 now": "ring [PHONE] now", "paid by 4111.1111.1111.1111 today": "paid by [CARD] today",
             "on 2024-05-17 12 we sold 12345678 of a7654321b": "on 2024-05-17 12 we sold 12345678 of a7654321b"}
    frame = spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string")
    assert [r.text for r in privacy.redact(frame, model).orderBy("doc_id").collect()] == list(asked.values())
    assert [r.spans for r in privacy.find_personal_data(frame, model).orderBy("doc_id").collect()] == ["phone:5:20", "card:8:27", ""]


def test_language_of_held_out_documents(docs, rows):
    model = language.fit_language(docs)
    found = language.identify_language(docs, model).collect()
    for r in found:
        if r.doc_id in (902, 903, 904):
            assert (r.lang_pred, r.score) == ("und", 0)
    known = [r.lang_pred == r.lang for r in found if r.doc_id is not None and r.doc_id < 240]
    assert np.mean(known) > 0.9
    assert language.fit_language(docs.limit(0)) is None
    assert language.identify_language(docs, None).first().lang_pred == "und"


def test_pieces_decode_to_the_text():
    vocabulary = subword.default_vocabulary()
    texts = ["", "a", " a  b ", "\n\n", "▁a▁", "日本語 テスト", "a" * 700, "\x00é" * 40, "hello under the stones " * 9]
    plain = subword.Encoder(vocabulary, 0.0, 1)
    import os

    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], subword.MODEL_FILE))
    for text in texts:
        if "▁" not in text:
            assert plain.encode([text])[0].tolist() == library.encode(text)
    one, two = (subword.Encoder(vocabulary, 0.2, seed).encode(texts) for seed in (1, 2))
    assert one[0].tolist() != two[0].tolist()
    assert vocabulary.decode(*one).to_pylist() == vocabulary.decode(*two).to_pylist() == texts


def test_pieces_of_odd_documents(docs):
    vocabulary = subword.default_vocabulary()
    back = subword.decode_pieces(subword.encode_pieces(docs, vocabulary), vocabulary).collect()
    assert len(back) == docs.count() and all(r.text == r.decoded for r in back)


def test_mixing_meets_weights(spark, docs):
    weights = spark.createDataFrame([("s0", 1.0), ("s1", 3.0)], "source string, weight double")
    rates = mixing.source_rates(docs, weights, epochs=40.0)
    mixed = mixing.mix_sources(docs, rates)
    assert mixed.columns == docs.columns
    sizes = Counter()
    for r in mixed.select("source", F.length("text").alias("n")).collect():
        sizes[r.source] += r.n or 0
    assert 2.5 < sizes["s1"] / sizes["s0"] < 3.5 and sizes["s2"] == 0
    again = mixing.mix_sources(docs.repartition(7), rates)
    ids, same = (sorted(r.doc_id for r in x.where("doc_id IS NOT NULL").collect()) for x in (mixed, again))
    assert ids == same
    assert mixing.mix_sources(docs.limit(0), mixing.source_rates(docs.limit(0))).count() == 0
