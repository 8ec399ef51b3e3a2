"""Personal data in texts: fixed patterns, and further spans by aggregated weak labels.

Spans that match a strict pattern and its checks always count. Looser patterns
propose further candidates: obscured mail addresses, phone numbers without a
country code, addresses of the newer internet protocol, card numbers with odd
separators. Three weak labelers vote on every span, strict ones included:

* shape: a pattern that well-formed values of the kind meet; looser patterns imply it, so it has no vote on their spans,
* gazetteer: a known start or end (top-level domains, card issuers, area codes),
* context: words before the span that announce the kind, or speak against it.

Expectation-maximisation over the counts of vote patterns estimates how reliable
each labeler is for each kind, and with that how likely each pattern of votes is
personal data. Strict spans are taken as certain, so the estimate starts from them. These soft labels train the final classifier, a naive Bayes model
over the span's length, digits and signs, its known start or end and the words before
it, which decides on the candidates.

Everything that touches texts or spans is made of SQL functions. One row stays
one row: nothing is shuffled but the counts, and only these few counts, bounded
by the number of possible patterns, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdflow.llm.tables import saved

KINDS = ("email", "ip", "card", "phone")
_MAIL = "A-Za-z0-9._%+-"
# Repetitions are possessive and runs are entered at their start only: the matches are the same as
# without, but a long run of digits or letters is read once and needs no deep recursion.
STRICT = {
    "email": rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++\x20?[(\[](?:at|AT)[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[](?:dot|DOT)[)\]])\x20?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[./_][0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+(.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
}
#: What a text must hold for a kind to occur in it at all.
NEEDS = {"email": r"@|[(\[](?:at|AT)[)\]]", "ip": r"[0-9]\.[0-9]|:[0-9A-Fa-f]{1,4}:", "card": r"[0-9]{2}|[0-9][\x20-][0-9]", "phone": r"[0-9]"}
SHAPE = {
    "email": r"^[A-Za-z0-9][A-Za-z0-9._+-]{0,63}\W.*[A-Za-z]{2,}$", "ip": r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$|:",
    "card": r"^[0-9]{4}[^0-9]?[0-9]{4,6}[^0-9]?[0-9]{4,5}[^0-9]?[0-9]{0,4}$", "phone": r"[0-9]{3}[^0-9]+[0-9]{3}[^0-9]?[0-9]{4}$",
}
GAZETTEER = {
    "email": r"(?i)\b(?:com|net|org|edu|gov|info|io|eu|de|fr|es|uk|it|nl|ch|at|us|ca|mx)$", "ip": r"^(?:[1-9]|[1-9][0-9]|1[0-9]{2}|2[01][0-9]|22[0-3])\.|^(?:2|fe|fd)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35|30|36|38)", "phone": r"^\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])|^\(?[2-9][0-9]{2}",
}
FOR = {
    "email": r"(?i)(?:mail|contact|kontakt|correo|courriel|write to)", "ip": r"(?i)(?:\bip\b|server|host|address|adresse)",
    "card": r"(?i)(?:card|karte|carte|tarjeta|visa|mastercard|credit|payment)", "phone": r"(?i)(?:phone|call|tel|mobile|cell|fax|handy|whatsapp)",
}
AGAINST = r"(?i)(?:version|isbn|issn|order|invoice|figure|table|section|article|release|build)\W{0,3}$"
CONTEXT = 30


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """True if the check digit of the number in ``value`` is right."""
    digits = F.reverse(_digits(value))
    digit = lambda i: F.substring(digits, i + 1, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 0, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + doubled(i)) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """The checks that a strict match must pass."""
    count = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(count.between(12, 19), _luhn(value)).otherwise(False)
    return count.between(9, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """array<struct<start, end, value, before>> of all matches, in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    step = lambda done, pair: F.struct(
        (done["at"] + F.length(pair["gap"]) + F.length(pair["value"])).alias("at"),
        F.concat(done["all"], F.array(F.struct(
            (done["at"] + F.length(pair["gap"])).alias("start"),
            (done["at"] + F.length(pair["gap"]) + F.length(pair["value"])).alias("end"), pair["value"].alias("value"),
            F.right(pair["gap"], F.lit(CONTEXT)).alias("before")))).alias("all"))
    empty = F.expr("CAST(array() AS array<struct<start: int, end: int, value: string, before: string>>)")
    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("value"))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("all")), step, lambda done: done["all"])


def _kind_spans(text: Column, number: int, strict: bool) -> Column:
    """Spans of one kind with their votes and features."""
    kind = KINDS[number]
    found = matches(text, (STRICT if strict else LOOSE)[kind])
    if strict:
        found = F.filter(found, lambda m: _holds(kind, m["value"]))
    vote = lambda value, pattern: F.when(value.rlike(pattern), "1").otherwise("0")
    known = lambda m: vote(m["value"], GAZETTEER[kind])
    context = lambda m: F.when(m["before"].rlike(AGAINST), "0").when(m["before"].rlike(FOR[kind]), "1").otherwise("-")
    spans = F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(number).alias("number"), m["end"].alias("end"), F.lit(strict).alias("strict"),
        F.concat(vote(m["value"], SHAPE[kind]) if strict else F.lit("-"), known(m), context(m)).alias("votes"),
        F.concat_ws(" ", F.least(F.length(m["value"]), F.lit(40)), F.least(F.length(_digits(m["value"])), F.lit(20)),
                    F.least(F.length(F.regexp_replace(m["value"], r"\w", "")), F.lit(8)), known(m), context(m)).alias("looks")))
    none = F.expr("CAST(array() AS array<struct<start: int, number: int, end: int, strict: boolean, votes: string, looks: string>>)")
    return F.coalesce(F.when(text.rlike(NEEDS[kind]), spans), none)


def _spans(text: Column) -> Column:
    return F.array_sort(F.concat(*[_kind_spans(text, n, strict) for n in range(len(KINDS)) for strict in (True, False)]))


@dataclass(frozen=True)
class SpanModel:
    """Log-odds that a span is personal data, by kind and by (kind, feature place, feature)."""

    prior: dict[int, float]
    odds: dict[tuple[int, int, str], float]

    def likely(self, number: int, looks: str) -> bool:
        return self.prior.get(number, -1.0) + sum(self.odds.get((number, i, f), 0.0) for i, f in enumerate(looks.split(" "))) > 0


def reliabilities(votes: dict[str, int], certain: dict[str, int] | None = None, steps: int = 100) -> dict[str, float]:
    """Chance that a span with these votes is personal data, by expectation-maximisation.

    ``votes`` counts the spans with each pattern: a character for each labeler,
    1 for, 0 against, - for no vote. ``certain`` counts spans that are known to be personal data.
    Labelers are taken as independent; they start as right in 8 of 10 cases, and on certain spans as they were.
    """
    certain = certain or {}
    labelers = range(len(next(iter([*votes, *certain]), "")))
    known = {(i, v): sum(n for p, n in certain.items() if p[i] == v) for i in labelers for v in "01"}
    share, chance = 0.5, dict.fromkeys(votes, 0.0)
    right: dict[tuple[int, int], float] = {}

    def learn(seen: dict[str, int]) -> None:
        for i in labelers:
            for truth in (0, 1):
                weight = {v: truth * known[i, v] + sum(n * (chance[p] if truth else 1 - chance[p]) for p, n in seen.items() if p[i] == v) for v in "01"}
                start = 8 if truth else 2  # ten spans' worth of the first guess keep the two classes from changing places
                right[i, truth] = (start + weight["1"]) / (10 + weight["0"] + weight["1"])

    learn({})
    for _ in range(steps):
        for pattern in votes:
            by_truth = [1 - share, share]
            for i, vote in enumerate(pattern):
                for truth in (0, 1):
                    by_truth[truth] *= {"1": right[i, truth], "0": 1 - right[i, truth], "-": 1.0}[vote]
            chance[pattern] = by_truth[1] / sum(by_truth)
        share = (1 + sum(n * chance[p] for p, n in votes.items())) / (2 + sum(votes.values()))
        learn(votes)
    return chance


def train_span_model(counts: list[tuple[int, bool, str, str, int]]) -> SpanModel:
    """Final classifier from (kind number, strict, votes, looks, spans) counts."""
    by_kind: dict[tuple[int, bool], dict[str, int]] = defaultdict(lambda: defaultdict(int))
    for number, strict, votes, _, n in counts:
        by_kind[number, strict][votes] += n
    chance = {number: reliabilities(by_kind[number, False], by_kind[number, True]) for number in {c[0] for c in counts}}
    total: dict[int, list[float]] = defaultdict(lambda: [1.0, 1.0])
    seen: dict[tuple[int, int, str], list[float]] = defaultdict(lambda: [0.5, 0.5])
    for number, strict, votes, looks, n in counts:
        real = 1.0 if strict else chance[number][votes]
        for truth, part in enumerate((1 - real, real)):
            total[number][truth] += n * part
            for i, feature in enumerate(looks.split(" ")):
                seen[number, i, feature][truth] += n * part
    prior = {number: math.log(t[1] / t[0]) for number, t in total.items()}
    return SpanModel(prior, {k: math.log(s[1] / s[0]) - prior[k[0]] for k, s in seen.items()})


def personal_data(docs: DataFrame, text: str = "text", with_text: bool = False) -> DataFrame:
    """``docs``, without its text unless asked for, with ``spans``: array<struct<start, number, end, strict>>.

    ``number`` is the kind's place in KINDS; spans are ordered by start, then
    kind. A null text has none. A loose span is kept if the classifier finds it
    likely and no strict span overlaps it. A column named ``spans`` is replaced.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "spans" and (c != text or with_text)]
    found = saved(docs.select(*rest, _spans(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("spans")), "personal-data")
    certain = F.filter("spans", lambda s: s["strict"])
    free = lambda s: ~F.exists(certain, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))
    spans = F.filter("spans", lambda s: s["strict"] | free(s))
    looks = found.select(F.explode(spans).alias("s")).groupBy("s.number", "s.strict", "s.votes", "s.looks").count()
    counts = [tuple(r) for r in looks.orderBy("number", "strict", "votes", "looks").collect()]
    model = train_span_model(counts)
    likely = sorted({f"{n} {looks}" for n, strict, _, looks, _ in counts if not strict and model.likely(n, looks)})
    known = F.array(*map(F.lit, likely)).cast("array<string>")
    kept = F.filter(spans, lambda s: s["strict"] | F.array_contains(known, F.concat_ws(" ", s["number"], s["looks"])))
    return found.select(*rest, F.transform(kept, lambda s: F.struct(s["start"], s["number"], s["end"], s["strict"])).alias("spans"))


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["number"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans the first names the gap."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    step = lambda done, s: F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), F.concat(
        done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.get(names, s["number"])).alias("out"))).otherwise(
            F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out")))
    return F.when(F.size(spans) > 0, F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)
