"""Rules that mark placeholder and malformed person records as junk.

Two rule sets exist. Both reject a row when all legacy and secondary record
numbers are NULL, when first and last name are both NULL, when either name has
a digit, or when the upper-cased full name contains a placeholder word.

* ``exact`` joins last, first and middle name with ``#`` and rejects a last
  name equal to ``TEST``; that test is unknown for a NULL last name.
* ``substring`` joins the names with nothing (a word may span parts) and
  rejects a full name containing ``TEST``.

A row is kept only when no rule is true and none is unknown, so kept and
rejected rows partition the input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a placeholder person anywhere in the upper-cased full name.
PLACEHOLDER_WORDS = ("DO NOT USE", "BLOOD BANK", "BLOODBANK", "REFUND", "UNKNOWN", "CONFIDENTIAL")
RULE_SETS = ("exact", "substring")


def junk_flags(rules: str = "exact", last: str = "last_name", first: str = "first_name",
               middle: str = "middle_name", record_numbers: tuple[str, ...] = (
                   "legacy_id_1", "legacy_id_2", "secondary_id")) -> dict[str, Column]:
    """``kept`` (boolean, never NULL) and ``rules_hit`` (names of true rules) columns."""
    if rules not in RULE_SETS:
        raise ValueError(f"rules must be one of {RULE_SETS}")
    ln, fn, mn = F.col(last), F.col(first), F.col(middle)
    parts = [F.coalesce(c, F.lit("")) for c in (ln, fn, mn)]
    full = F.upper(F.concat_ws("#" if rules == "exact" else "", *parts))
    checks: dict[str, Column] = {
        "NO_RECORD_NUMBER": F.coalesce(*[F.col(c) for c in record_numbers]).isNull(),
        "NO_NAME": fn.isNull() & ln.isNull(),
        "DIGIT_IN_NAME": F.concat(*[F.coalesce(c, F.lit("")) for c in (fn, ln)]).rlike("[0-9]"),
    }
    for word in PLACEHOLDER_WORDS:
        checks["PLACEHOLDER_" + word.replace(" ", "_")] = full.contains(word)
    checks["TEST_RECORD"] = (ln == "TEST") if rules == "exact" else full.contains("TEST")
    any_rule = None
    for c in checks.values():
        any_rule = c if any_rule is None else (any_rule | c)
    kept = F.coalesce(~any_rule, F.lit(False))
    hits = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]),
                    lambda x: x.isNotNull())
    unknown = F.when(any_rule.isNull(), F.array(F.lit("UNKNOWN_OUTCOME")))
    return {"kept": kept, "rules_hit": F.concat(hits, F.coalesce(unknown, F.array().cast("array<string>")))}
