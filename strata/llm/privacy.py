"""Personal data in texts: exact rules, and candidates judged by boosted trees.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers.  Broader patterns
propose anything that looks similar.  In a run of digits and separators every span between two
separators is a candidate, so numbers side by side are told apart.  A candidate that the rules
miss is added if it passes the check of a card or phone number itself, or if gradient-boosted
trees score its form and surroundings above a threshold calibrated for precision.  The trees
learn from what passes a check, also written in ways that the rules don't know, and from what
can't be personal data; candidates with no such evidence are left for them to judge.

Everything is built from SQL functions.  The patterns use possessive repetition, so each text is
read in linear time and without recursion.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import free_name, read_table, stored

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9])++",
}
# Words with an @, and numbers of seven digits or more with up to three separators between digits.
PROPOSALS = {"email": r"(?<![^\s@])[^\s@]++@[^\s@]++", "number": r"(?<![0-9])[+(]?+[0-9](?:[ ().-]{0,3}+[0-9]){6,}+"}
FEWEST_DIGITS, MOST_DIGITS = 7, 19  # of a candidate number
# Card numbers in one piece, in fours, or as 4-6-5 and 4-6-4 digits.
CARD_FORM = (r"^(?:[0-9]{12,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}(?:\1[0-9]{1,3})?"
             r"|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5})$")
# Dates, decimals and versions, and rows of short numbers; a leading zero may begin a phone number.
NO_PHONE = (r"^(?:(?:19|20)[0-9]{2}[ .-][0-9]{1,2}[ .-][0-9]{1,2}(?![0-9]).*|[0-9]{1,2}[ .-][0-9]{1,2}[ .-](?:19|20)[0-9]{2}(?![0-9]).*"
            r"|[0-9]+\.[0-9]+|[1-9][0-9]{0,2}(?:\.[0-9]{1,3})+|[1-9][0-9]?(?:[ ().-]+[0-9]{1,2})+)$")
CONTEXT = 16  # characters before a candidate that its features look at
PRECISION = 0.99
TREES, DEPTH = 8, 3
FEATURES = ("digits", "letters", "others", "groups", "dots", "plus", "at", "bracket", "quoted", "follows_word", "card")

# A noncharacter that marks where matches begin and end; in a text itself it reads as U+FFFD.
MARK = "﷐"
RUN = 256


def _once(value: Column, use) -> Column:
    """Evaluate `value` once for all its uses in `use`."""
    return F.transform(F.array(value), use)[0]


def _parts(text: Column, pattern: str) -> Column:
    """The text cut at all matches; every second part is a match."""
    plain = F.translate(text, MARK, "�")
    return F.split(F.regexp_replace(plain, F.lit(pattern), F.lit(f"{MARK}$0{MARK}")), MARK, -1)


def _ends(sizes: Column) -> Column:
    """Running sums, in runs so that long arrays aren't copied for each of their values."""
    def sums(values, start):
        return F.aggregate(values, F.array(start), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def all_ends(every):
        def run(i):
            return F.slice(every, i * RUN + 1, F.lit(RUN))

        runs = F.sequence(F.lit(0), F.floor((F.size(every) - 1) / RUN).cast("int"))
        totals = F.transform(runs, lambda i: F.aggregate(run(i), F.lit(0), lambda a, x: a + x))
        return _once(sums(totals, F.lit(0)), lambda starts: F.flatten(F.transform(
            runs, lambda i: F.slice(sums(run(i), F.get(starts, i)), F.lit(2), F.lit(RUN)))))

    return _once(sizes, all_ends)


def _matches(text: Column, pattern: str, useful: Column) -> Column:
    """All matches as structs of start, end, match and what stands before and after; empty unless `useful`."""
    def located(parts):
        odd = F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2))
        return F.when(F.size(parts) > 2, _once(_ends(F.transform(parts, F.length)), lambda ends: F.transform(odd, lambda i: F.struct(
            F.get(ends, i - 1).alias("start"), F.get(ends, i).alias("end"), F.get(parts, i).alias("match"),
            F.substring(F.get(parts, i - 1), -CONTEXT, CONTEXT).alias("before"), F.substring(F.get(parts, i + 1), 1, 1).alias("after")))))

    none = F.expr("cast(array() as array<struct<start:int,end:int,match:string,before:string,after:string>>)")
    return F.coalesce(F.when(useful, _once(_parts(text, pattern), located)), none)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern passes its check."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    count = F.length(_digits(match))
    return count.between(12, 19) & F.call_function("luhn_check", _digits(match)) if kind == "card" else count.between(9, 15)


def _useful(text: Column, kind: str) -> Column:
    return text.contains("@") if kind == "email" else text.rlike("[0-9]")


def _rule_spans(text: Column, kind: str) -> Column:
    return F.filter(_matches(text, PATTERNS[kind], _useful(text, kind)), lambda m: _valid(kind, m["match"]))


def _confirmed(match: Column) -> Column:
    """Whether the rules take the whole candidate for personal data."""
    whole = [match.rlike(f"^{PATTERNS[k]}$") & _valid(k, match) for k in KINDS]
    return whole[0] | whole[1] | whole[2] | whole[3]


def _passes(match: Column) -> Column:
    """Whether a part of a longer run is a card or phone number by its form, digits and check digit."""
    card = match.rlike(CARD_FORM) & _valid("card", match)
    # Numbers of country code 1 have ten more digits.
    phone = match.rlike(f"^{PATTERNS['phone']}$") & _valid("phone", match) & (~match.startswith("+1") | (F.length(_digits(match)) == 11))
    return card | phone


def _like_card(match: Column) -> Column:
    """Whether a number is a card number, whatever separates its groups."""
    return F.regexp_replace(match, "[ ().-]+", " ").rlike(CARD_FORM) & _valid("card", match)


def _unlikely(m: Column) -> Column:
    """Whether a candidate number can't be a card or phone number: a part of a word, a wrong number of digits, a date and so on."""
    match, count = m["match"], F.length(_digits(m["match"]))
    return (m["before"].rlike(r"[\p{L}0-9_]$") | m["after"].rlike(r"^[\p{L}0-9_]") | match.rlike(NO_PHONE)
            | (~_like_card(match) & ((count > 15) | match.rlike("^(?!00)[0-9]+$"))))


def _unlikely_email(match: Column) -> Column:
    return ~match.rlike(r"^[^@]+@[^@]*[^@.]\.[^@.]{2,}$")


def _inner(m: Column, wanted) -> Column:
    """The `wanted` ones of all spans in a run of numbers that begin and end at separators."""
    def spans(parts, ends, i):
        gap = F.get(parts, i - 1)
        lead = F.regexp_extract(gap, "[+(]?$", 0)
        start = m["start"] + F.get(ends, i - 1) - F.length(lead)
        before = F.concat(m["before"], F.coalesce(F.get(parts, i - 2), F.lit("")), F.regexp_replace(gap, "[+(]$", ""))
        last = F.size(parts) - 2
        every = F.transform(F.sequence(i, F.least(i + 2 * (MOST_DIGITS - 1), last), F.lit(2)), lambda j: F.struct(
            start.alias("start"), (m["start"] + F.get(ends, j)).alias("end"),
            F.concat(lead, F.array_join(F.slice(parts, i + 1, j - i + 1), "")).alias("match"),
            F.substring(before, -CONTEXT, CONTEXT).alias("before"),
            F.when(j == last, m["after"]).otherwise(F.substring(F.get(parts, j + 1), 1, 1)).alias("after")))
        return F.filter(every, lambda s: F.length(_digits(s["match"])).between(FEWEST_DIGITS, MOST_DIGITS) & wanted(s))

    return _once(_parts(m["match"], "[0-9]++"), lambda parts: _once(_ends(F.transform(parts, F.length)), lambda ends: F.flatten(
        F.transform(F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)), lambda i: spans(parts, ends, i)))))


def _features(m: Column) -> dict[str, Column]:
    match, before = m["match"], m["before"]

    def count(characters):
        return F.length(F.regexp_replace(match, f"[^{characters}]", "")).cast("double")

    def flag(condition):
        return condition.cast("double")

    return dict(zip(FEATURES, (
        count("0-9"), count("A-Za-z"), F.length(F.regexp_replace(match, "[A-Za-z0-9]", "")).cast("double"),
        F.size(F.split(match, "[^A-Za-z0-9]+")).cast("double"), count("."), flag(match.startswith("+")), count("@"),
        flag(match.contains("(")), flag(before.rlike("[\"'=#/_-]$")), flag(before.rlike(r"[A-Za-z]$")), flag(_like_card(match))), strict=True))


class CandidateModel:
    """Boosted trees as SQL expressions, and the score from which a candidate counts.

    With `checks`, parts of longer runs that pass the check of a card or phone number count too.
    """

    def __init__(self, trees: list[tuple[float, str]], threshold: float = float("inf"), checks: bool = False):
        self.trees, self.threshold, self.checks = trees, threshold, checks

    def score(self, features: dict[str, Column]) -> Column:
        values = [features[name] for name in FEATURES]
        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + weight * _tree_value(iter(tree.splitlines()[1:]), values)
        return total

    def accepts(self, m: Column) -> Column:
        if not self.trees or self.threshold == float("inf"):
            return F.lit(False)
        return self.score(_features(m)) >= self.threshold

    def proves(self, m: Column) -> Column:
        return _passes(m["match"]) if self.checks else F.lit(False)


def _tree_value(lines, values: list[Column]) -> Column:
    """The expression that a printed decision tree stands for."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    feature, border = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree_value(lines, values)
    next(lines)  # the matching Else
    return F.when(values[int(feature)] <= float(border), low).otherwise(_tree_value(lines, values))


def _rewritten(match: Column) -> Column:
    """A confirmed number as others write it, with label 1, and cut off at a separator, with label 0."""
    digits = _digits(match)
    fours = F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", "$1 ")
    national = F.regexp_replace(match, r"^\+[0-9]{1,3}[ .-]+", "")

    def labelled(label, *values):
        return [F.struct(F.lit(label).alias("label"), value.alias("match")) for value in values]

    cards = labelled(1.0, match, F.translate(fours, " ", "."), F.regexp_replace(fours, " ", " - ")) + labelled(
        0.0, F.substring(fours, 1, 9), F.substring(fours, 1, 14), F.substring(fours, 6, 14))
    phones = labelled(1.0, match, F.regexp_replace(match, r"^\+", ""), F.regexp_replace(match, r"^\+", "00"), national,
                      F.regexp_replace(national, "^([(]?)", "$10"), F.regexp_replace(F.translate(national, "()", ""), "[ .-]+", "."))
    return F.when(match.startswith("+"), F.array(*phones)).otherwise(F.array(*cards))


def _examples(text: Column) -> Column:
    """Candidates with evidence for (label 1) or against them (label 0)."""
    def example(label, match, m):
        return F.struct(label.cast("double").alias("label"), match.alias("match"), m["before"].alias("before"), m["after"].alias("after"))

    def of_email(m):
        match = m["match"]
        accented = F.translate(match, "aou", "äöü")
        return F.when(_confirmed(match), F.array(example(F.lit(1), match, m), example(F.lit(1), accented, m))).when(
            _unlikely_email(match), F.array(example(F.lit(0), match, m))).otherwise(F.array())

    def of_number(m):
        match = m["match"]
        parts = F.transform(_inner(m, lambda s: _passes(s["match"]) | _unlikely(s)), lambda s: example(_passes(s["match"]), s["match"], s))
        known = F.filter(_rewritten(match), lambda x: (x["label"] == 0) | ~_unlikely({"match": x["match"], "before": F.lit(""), "after": F.lit("")}))
        return F.when(match.rlike(f"^{PATTERNS['ip']}$"), F.array()).when(
            _confirmed(match), F.transform(known, lambda x: example(x["label"], x["match"], m))).otherwise(parts)

    numbers = _matches(text, PROPOSALS["number"], _useful(text, "ip"))
    return F.flatten(F.concat(F.transform(_matches(text, PROPOSALS["email"], _useful(text, "email")), of_email), F.transform(numbers, of_number)))


def fit_candidates(docs: DataFrame, text: str = "text", seed: int = 3) -> CandidateModel:
    """Train the trees and calibrate their threshold on all candidates from `docs`.

    The labels are checks of the candidates themselves, not what the rules find in the text.
    Candidates with equal features are one row that weighs as much as they are.  For the threshold,
    each half of the candidates is scored by trees that learned from the other half; the trees of
    the model learn from both.  Unless both halves have candidates of both kinds, none are accepted.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    m = F.col("m")
    rows = docs.select(F.explode(_examples(F.col(text))).alias("m")).select(
        m["label"].alias("label"), F.pmod(F.xxhash64("m", F.lit(seed)), F.lit(2)).alias("half"),
        *(value.alias(name) for name, value in _features(m).items()))
    rows = stored(rows.groupBy("label", "half", *FEATURES).agg(F.count("*").cast("double").alias("weight")), "candidates")
    if rows.select("label", "half").distinct().count() < 4:
        return CandidateModel([], checks=True)
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)

    def learned(examples: DataFrame) -> CandidateModel:
        fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=seed, weightCol="weight").fit(examples)
        return CandidateModel([(w, t.toDebugString) for w, t in zip(fitted.treeWeights, fitted.trees, strict=True)], checks=True)

    features = {n: F.col(n) for n in FEATURES}
    first, second = (learned(data.where(F.col("half") == half)) for half in (0, 1))
    score = F.when(F.col("half") == 0, second.score(features)).otherwise(first.score(features))
    scored = rows.select("label", "weight", F.round(score, 3).alias("score"))
    steps = scored.groupBy("score").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")).orderBy(F.desc("score")).collect()
    model = learned(data)
    right = total = 0.0
    for step in steps:
        right, total = right + step.right, total + step["all"]
        if right >= PRECISION * total:
            model.threshold = step.score
    return model


def _number_spans(m: Column, model: CandidateModel) -> Column:
    """Spans in a run of numbers that pass a check or that the trees accept."""
    return _spans(_inner(m, lambda s: model.proves(s) | (~_unlikely(s) & model.accepts(s))), partial(_kind_number, "number"), model.proves)


def _added_spans(text: Column, model: CandidateModel) -> Column:
    """Candidates that pass a check or that the trees accept; they may overlap."""
    emails = F.filter(_matches(text, PROPOSALS["email"], _useful(text, "email")), lambda m: ~_unlikely_email(m["match"]) & ~m["match"].rlike(PATTERNS["email"]) & model.accepts(m))
    runs = F.filter(_matches(text, PROPOSALS["number"], _useful(text, "ip")), lambda m: ~_confirmed(m["match"]))
    return F.concat(_spans(emails, partial(_kind_number, "email")), F.flatten(F.transform(runs, lambda m: _number_spans(m, model))))


def _rule_kind(number: int, match: Column) -> Column:
    return F.lit(number)


def _kind_number(proposal: str, match: Column) -> Column:
    if proposal == "email":
        return F.lit(0)
    return F.when(_like_card(match) & ~match.startswith("+"), 2).otherwise(3)


def _spans(matches: Column, kind, proven=lambda m: F.lit(False)) -> Column:
    """Start, number of the kind and end of each match, and whether it is proven."""
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), kind(m["match"]).alias("kind"), m["end"].alias("end"), proven(m).alias("proven")))


def _kept(items: Column, border: int, moved, keep) -> Column:
    """The items that `keep` accepts, given a border that `moved` may shift with each of them.

    Done in runs, so that long arrays aren't copied for each of their values.
    """
    def step(state, s):
        return F.struct(moved(state["border"], s).alias("border"),
                        F.when(keep(state["border"], s), F.concat(state["kept"], F.array(s))).otherwise(state["kept"]).alias("kept"))

    def folded(every):
        none = F.slice(every, 1, 0)

        def run(state, i):
            part = F.aggregate(F.slice(every, i * RUN + 1, F.lit(RUN)), F.struct(state["border"].alias("border"), none.alias("kept")), step)
            return _once(part, lambda p: F.struct(p["border"].alias("border"), F.concat(state["kept"], F.array(p["kept"])).alias("kept")))

        runs = F.sequence(F.lit(0), F.floor((F.size(every) - 1) / RUN).cast("int"))
        start = F.struct(F.lit(border).alias("border"), F.slice(F.array(none), 1, 0).alias("kept"))
        return F.when(F.size(every) > 0, F.flatten(F.aggregate(runs, start, run)["kept"])).otherwise(every)

    return _once(items, folded)


def _free(taken: Column, wanted: Column) -> Column:
    """The wanted spans that overlap no taken one; of those that overlap each other the first and longest."""
    def entries(spans, own):
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), (-s["end"]).alias("back"), s.alias("span")))

    def own(s):
        return s["own"] == 1

    def chosen(spans):
        every = F.reverse(F.array_sort(F.concat(entries(taken, 0), entries(spans, 1))))
        # from the end: drop what reaches into a taken span behind it
        left = F.reverse(_kept(every, 2**31 - 1, lambda border, s: F.when(own(s), border).otherwise(F.least(border, s["start"])),
                               lambda border, s: ~own(s) | (-s["back"] <= border)))
        # from the start: drop what begins in a span before it
        free = _kept(left, 0, lambda border, s: F.when(own(s) & (s["start"] < border), border).otherwise(F.greatest(border, -s["back"])),
                     lambda border, s: own(s) & (s["start"] >= border))
        return F.transform(free, lambda s: s["span"])

    return _once(wanted, lambda spans: F.when(F.size(spans) > 0, chosen(spans)).otherwise(spans))


def _with_added(base: Column, added: Column) -> Column:
    """The base spans and the added ones that fit between them, proven ones first."""
    def joined(taken, which):
        return F.concat(taken, _free(taken, F.filter(added, which)))

    return _once(_once(base, lambda taken: joined(taken, lambda s: s["proven"])), lambda taken: joined(taken, lambda s: ~s["proven"]))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, model: CandidateModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in each whole text.

    Returns the id, the number of rule spans of each kind, `base_sha256` over the rule spans, and
    `spans`, which also has the added candidates; these overlap no other span.  Spans are written as kind:start:end in
    code points, ordered by start.  Null texts count as empty; repeated rows give repeated rows.
    """
    column = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.col(doc_id).alias("id"), *(
        _spans(_rule_spans(column, kind), partial(_rule_kind, number)).alias(kind) for number, kind in enumerate(KINDS)),
        _added_spans(column, model).alias("added"))
    base = F.concat(*KINDS)
    return found.select(F.col("id").alias(doc_id), *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(_with_added(base, F.col("added"))).alias("spans"))


def redact(docs: DataFrame, model: CandidateModel, text: str = "text") -> DataFrame:
    """Replace personal data in `text` by the name of its kind, such as `[EMAIL]`; null stays null.

    Cards are replaced after phone numbers, whose digits could read as a card.
    """
    def replaced(column, pattern, useful, label):
        def parts_joined(parts):
            return F.array_join(F.transform(parts, lambda p, i: F.when(i % 2 == 1, label(
                p, F.substring(F.get(parts, i - 1), -CONTEXT, CONTEXT), F.substring(F.get(parts, i + 1), 1, 1))).otherwise(p)), "")

        return F.when(useful, _once(_parts(column, pattern), parts_joined)).otherwise(column)

    def by_rule(kind):
        return lambda p, before, after: F.when(_valid(kind, p), F.lit(f"[{kind.upper()}]")).otherwise(p)

    def email(p, before, after):
        return F.when(~_unlikely_email(p) & model.accepts({"match": p, "before": before, "after": after}), F.lit("[EMAIL]")).otherwise(p)

    def numbers(p, before, after):
        run = F.struct(F.lit(0).alias("start"), p.alias("match"), before.alias("before"), after.alias("after"))
        labels = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

        def cut(characters, spans):
            def end(i):
                return F.when(i < 0, 0).otherwise(F.get(spans, F.greatest(i, F.lit(0)))["end"])

            def between(start, stop):
                return F.array_join(F.slice(characters, start + 1, stop - start), "")

            pieces = F.transform(spans, lambda s, i: F.concat(between(end(i - 1), s["start"]), F.get(labels, s["kind"])))
            return F.concat(F.array_join(pieces, ""), between(end(F.size(spans) - 1), F.size(characters)))

        found = _once(_once(run, lambda m: _number_spans(m, model)), lambda spans: F.array_sort(_with_added(F.slice(spans, 1, 0), spans)))
        return _once(found, lambda spans: F.when(F.size(spans) > 0, _once(F.split(p, ""), lambda characters: cut(characters, spans))).otherwise(p))

    step = free_name(docs.columns, "redacted")
    out = docs.withColumn(step, F.col(text))
    for kind in ("email", "ip", "phone", "card"):
        out = out.withColumn(step, replaced(F.col(step), PATTERNS[kind], _useful(F.col(step), kind), by_rule(kind)))
    if model.trees:
        out = out.withColumn(step, replaced(F.col(step), PROPOSALS["email"], _useful(F.col(step), "email"), email))
    if model.trees or model.checks:
        out = out.withColumn(step, replaced(F.col(step), PROPOSALS["number"], _useful(F.col(step), "ip"), numbers))
    return out.select(*(F.col(step).alias(c) if c == text else F.col(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, folder, "documents")
    return find_personal_data(docs, fit_candidates(docs))
