import random
import re

import pytest
from corpora import WORDS, odd_texts, prose

from mdflow.llm.personal_data import KINDS, personal_data, redacted, reliabilities, span_list

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# All addresses and numbers are made up for the test.
TEXTS = [
    "mail 𝒳 jo.doe@mail.example.com, or a@b.c_d@e.f or x@y", "from 10.0.0.1.2.3.4.5 to 256.1.1.1 and 001.002.003.004",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112 and 4111111111111111", "call +1 (403) 555-9312 or +49 30 1234 or +1.2",
    "+4111 1111 1111 1111", "9" * 5000 + " " + "1." * 3000, "a" * 30000 + "@" + ".b" * 20000, "@@..++ +" + "." * 3000 + "1 a@b..c",
    "write to jo (at) example (dot) org now, phone: (403) 555-9312, version 403-555-9312",
    "p\n+1 403\n555 9312, 1.2.3.4²",
]


def luhn(value):
    digits = [int(c) for c in reversed(re.sub("[^0-9]", "", value))]
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(digits)) % 10 == 0


def plain_spans(text):
    spans = []
    for n, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = len(re.sub("[^0-9]", "", m[0]))
            ok = {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                  "card": 12 <= digits <= 19 and luhn(m[0]), "phone": 9 <= digits <= 15}[kind]
            if ok:
                spans.append((m.start(), n, m.end()))
    return sorted(spans)


@pytest.fixture(scope="module")
def found(spark):
    texts = [*TEXTS, *odd_texts(), TEXTS[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS number", "'x' AS spans")
    return texts, docs, personal_data(docs)


def test_strict_spans_match_plain_patterns(found):
    texts, _, spans = found
    got = {r.doc_id: [(s.start, s.number, s.end) for s in r.spans if s.strict] for r in spans.collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_spans_are_listed_and_redacted(found):
    texts, docs, spans = found
    both = docs.select("doc_id", "text").join(spans.select("doc_id", "spans"), "doc_id")
    rows = {r.doc_id: r for r in both.select("doc_id", redacted(both.text, both.spans).alias("out"), span_list(both.spans).alias("list")).collect()}
    assert rows[3].out == "call <phone> or +49 30 1234 or +1.2" and rows[3].list == "phone:5:22"
    assert rows[0].out.startswith("mail 𝒳 <email>, or ") and rows[len(TEXTS)].out is None and rows[len(TEXTS) + 1].out == ""


def test_obscured_data_is_added_and_lookalikes_are_refused(spark):
    # All addresses and numbers are made up for the test.
    rng, texts, labels = random.Random(5), [], []
    phone = lambda: f"{rng.randint(200, 999)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    name = lambda: rng.choice(WORDS)
    kinds = [
        (0, True, lambda: ("please mail ", f"{name()}.{name()} (at) {name()} (dot) {rng.choice(['com', 'org', 'net'])}")),
        (0, False, lambda: (f"{name()} release ", f"{name()} (at) {name()} (dot) {name()}")),
        (3, True, lambda: (rng.choice(["call me at ", "my phone: ", "mobile "]), phone())),
        (3, False, lambda: (rng.choice(["order ", "invoice ", "see version "]), phone())),
        (0, None, lambda: ("contact ", f"{name()}@{name()}.com")),
        (3, None, lambda: ("call ", f"+1 {phone()}")),
    ]
    for i in range(900):
        number, real, make = kinds[i % len(kinds)]
        before, value = make()
        start = f"{prose(rng, 8)} {before}"
        texts.append(f"{start}{value} {prose(rng, 5)}")
        labels.append((number, real, len(start), len(start) + len(value)))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    added = {r.doc_id: [(s.number, s.start, s.end) for s in r.spans if not s.strict] for r in personal_data(docs).collect()}
    for number in (0, 3):
        hits = {real: [(number, start, end) in added[i] for i, (n, r, start, end) in enumerate(labels) if n == number and r is real]
                for real in (True, False)}
        assert sum(hits[True]) >= 0.95 * len(hits[True]) and sum(hits[False]) <= 0.05 * len(hits[False]), (number, sum(hits[True]), sum(hits[False]))


def test_reliable_labelers_outvote_a_random_one():
    # Two labelers that mostly agree, and one that votes at random.
    votes = {"111": 450, "110": 450, "001": 450, "000": 450, "101": 50, "100": 50, "011": 50, "010": 50}
    chance = reliabilities(votes)
    assert min(chance["111"], chance["110"]) > 0.9 and max(chance["001"], chance["000"]) < 0.1


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
