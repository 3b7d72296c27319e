"""Column type inference for landed text values.

A column's type is the first of these that *every* non-blank (trimmed) value
fits: BOOLEAN (true/false/0/1/yes/no/y/n, any case), NUMBER (optional sign
and digits), FLOAT (decimal number with optional exponent, or nan/inf), DATE
(all values in one of four layouts), TIMESTAMP_NTZ (all values in one of three
layouts); otherwise VARCHAR, and VARCHAR when no value is left.  Underscores in
numbers are rejected.

Inference is one aggregation: each value is tested against every rule, and
``bool_and`` per column folds the tests, so all columns of all files are typed
in a single pass with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words read as booleans (any case).
BOOLEAN_WORDS = ["true", "false", "0", "1", "yes", "no", "y", "n"]
TRUE_WORDS = ["true", "1", "yes", "y"]

INTEGER = r"^[+-]?\d+$"
TOO_LONG = r"^[+-]?\d{39,}$"  # no warehouse number holds these
DECIMAL = r"(?i)^[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|inf|infinity)$"

# Date layouts in the order they are tried: (name, full-match regex, positions
# of year, month, day among the value's digit runs).
DATE_LAYOUTS = [
    ("yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$", (0, 1, 2)),
    ("d-M-yyyy", r"^\d{1,2}-\d{1,2}-\d{4}$", (2, 1, 0)),
    ("M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$", (2, 0, 1)),
    ("yyyy/M/d", r"^\d{4}/\d{1,2}/\d{1,2}$", (0, 1, 2)),
]
# Timestamp layouts in the order they are tried; positions of y, m, d, H, M, S.
TIMESTAMP_LAYOUTS = [
    ("yyyy-M-d H:m:s", r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$", (0, 1, 2, 3, 4, 5)),
    ("yyyy-M-d H:m:s.f", r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}$", (0, 1, 2, 3, 4, 5)),
    ("d-M-yyyy H:m:s", r"^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}:\d{1,2}$", (2, 1, 0, 3, 4, 5)),
]


def _digits(v: Column) -> Column:
    """The runs of digits of a value whose layout already matched."""
    return F.split(v, r"[-/ :.]")


def _part(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i + 1)).try_cast("int")


def fits_date(v: Column, pattern: str, positions) -> Column:
    parts = _digits(v)
    y, m, d = (_part(parts, i) for i in positions)
    ok = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).isNotNull()
    return F.when(v.rlike(pattern), F.coalesce(ok, F.lit(False))).otherwise(F.lit(False))


def fits_timestamp(v: Column, pattern: str, positions) -> Column:
    parts = _digits(v)
    y, m, d, hh, mi, ss = (_part(parts, i) for i in positions)
    ok = F.try_make_timestamp_ntz(y, m, d, hh, mi, ss).isNotNull() & (hh < 24) & (mi < 60) & (ss < 60)
    return F.when(v.rlike(pattern), F.coalesce(ok, F.lit(False))).otherwise(F.lit(False))


def rule_tests(v: Column) -> dict[str, Column]:
    """Every rule as a boolean test of one trimmed, non-blank value."""
    tests = {
        "BOOLEAN": F.lower(v).isin(BOOLEAN_WORDS),
        "NUMBER": v.rlike(INTEGER),
        "FLOAT": v.rlike(DECIMAL),
    }
    for name, pattern, groups in DATE_LAYOUTS:
        tests[f"DATE {name}"] = fits_date(v, pattern, groups)
    for name, pattern, groups in TIMESTAMP_LAYOUTS:
        tests[f"TIMESTAMP_NTZ {name}"] = fits_timestamp(v, pattern, groups)
    return tests


RULES = (["BOOLEAN", "NUMBER", "FLOAT"] + [f"DATE {name}" for name, _, _ in DATE_LAYOUTS]
         + [f"TIMESTAMP_NTZ {name}" for name, _, _ in TIMESTAMP_LAYOUTS])


def flag_name(rule: str) -> str:
    return f"_fits_{RULES.index(rule)}"


def fold_rules(value: Column) -> list[Column]:
    """Aggregations: for each rule, whether every value of the group fits it."""
    return [F.bool_and(test).alias(flag_name(rule)) for rule, test in rule_tests(value).items()]


def choose_rule(non_blank: Column) -> Column:
    """The first rule all values fit, as 'TYPE' or 'TYPE layout'; VARCHAR otherwise or when empty."""
    expr = F.when(F.coalesce(non_blank, F.lit(0)) == 0, F.lit("VARCHAR"))
    for rule in RULES:
        expr = expr.when(F.col(flag_name(rule)), F.lit(rule))
    return expr.otherwise(F.lit("VARCHAR"))


def base_type(rule: Column) -> Column:
    """'DATE yyyy-M-d' -> 'DATE'."""
    return F.split(rule, " ", 2)[0]


def base_type_of(rule: str) -> str:
    """Plain-Python form of ``base_type``."""
    return rule.split(" ", 1)[0]


def fits_rule(value: Column, rule: Column) -> Column:
    """Whether a trimmed non-blank value fits an already chosen rule (VARCHAR always fits)."""
    expr = F.when(rule == "VARCHAR", F.lit(True))
    for name, test in rule_tests(value).items():
        expr = expr.when(rule == name, test)
    return expr.otherwise(F.lit(False))


def cast_by_rule(value: Column, rule: str) -> Column:
    """A trimmed text value as the chosen rule's type; values that do not fit become NULL."""
    t = rule.split(" ", 1)[0]
    blank = value.isNull() | (value == "")
    if t == "BOOLEAN":
        out = F.when(F.lower(value).isin(TRUE_WORDS), F.lit(True)).when(F.lower(value).isin(BOOLEAN_WORDS),
                                                                          F.lit(False))
    elif t == "NUMBER":
        out = F.when(value.rlike(INTEGER), value.try_cast("decimal(38,0)"))
    elif t == "FLOAT":
        out = F.when(value.rlike(DECIMAL), value.try_cast("double"))
    elif t == "DATE":
        name = rule.split(" ", 1)[1]
        _, pattern, pos = next(x for x in DATE_LAYOUTS if x[0] == name)
        parts = _digits(value)
        y, m, d = (_part(parts, i) for i in pos)
        out = F.when(value.rlike(pattern),
                     F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date"))
    elif t == "TIMESTAMP_NTZ":
        name = rule.split(" ", 1)[1]
        _, pattern, pos = next(x for x in TIMESTAMP_LAYOUTS if x[0] == name)
        parts = _digits(value)
        y, m, d, hh, mi, _s = (_part(parts, i) for i in pos)
        secs = F.regexp_extract(value, r"(\d{1,2}(?:\.\d{1,6})?)$", 1).try_cast("decimal(8,6)")
        out = F.when(value.rlike(pattern) & (secs < 60), F.try_make_timestamp_ntz(y, m, d, hh, mi, secs))
    else:
        out = value
    return F.when(~blank, out)


SPARK_TYPES = {"BOOLEAN": "boolean", "NUMBER": "decimal(38,0)", "FLOAT": "double", "DATE": "date",
               "TIMESTAMP_NTZ": "timestamp_ntz", "VARCHAR": "string"}
