"""Texts full of numbers take linear time, and those without letters have no language."""

import time

from strata.llm import language, privacy


def test_many_phone_numbers_in_one_text(spark):
    # made-up phone numbers for the test, some known to the rules and some not
    text = " and ".join(f"+49 30 {1000000 + i}" for i in range(30_000)) + " or 4111 1111 1111 1111 or " + " ".join(
        f"030 {1000000 + i}" for i in range(2_000))
    docs = spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")
    model = privacy.CandidateModel([], checks=True)
    start = time.monotonic()
    found = {r.doc_id: r for r in privacy.find_personal_data(docs, model).collect()}
    clean = {r.doc_id: r.text for r in privacy.redact(docs, model).collect()}
    assert found[1].n_phone >= 30_000 and found[2].spans == "" and clean[2] == "none"
    assert clean[1].count("[PHONE]") >= 30_000 and "[CARD]" in clean[1] and "+49" not in clean[1]
    assert time.monotonic() - start < 60


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "½ ² 3"), (2, "a"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs, language.LanguageModel(["en", "de"])).collect()}
    assert found[1] == found[3] == "und" and found[2] in ("en", "de")
