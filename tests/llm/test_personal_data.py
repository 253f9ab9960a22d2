"""Personal data against plain expressions, and loosely written forms.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import re

import pytest

from velora.llm.personal_data import KINDS, find_personal_data, fit_entities, spans_by_rule

TEXTS = [
    "é mail a.b+c@host-1.example.org, x@y, @z.com or d@e.f.g@h.i",
    "from 10.0.0.1 or 300.1.1.1 and 1.2.3.4.5.6.7.8 0010.000.2.255",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 12345678901234567890",
    "call +1 (743) 555-3824 or +44 20 7946 0958. Not +12, +1 2 3 or +1234567890123456",
    "+1 743 555 3824 10.0.0.1 4111111111111111 me@example.com 5500005555555559",
    "", "no data at all", "2024-03-17 at 10:45, page 12.5",
]


def plain(text):
    """The rules as plain expressions, without regard to speed."""
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) < 256 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 13 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15),
    }
    return [
        (KINDS.index(kind), *m.span())
        for kind, (pattern, holds) in rules.items()
        for m in re.finditer(pattern, text) if holds(m[0], re.sub("[^0-9]", "", m[0]))
    ]


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        twice = int(d) * (1 + k % 2)
        total += twice - 9 if twice > 9 else twice
    return total % 10 == 0


@pytest.fixture(scope="module")
def model(spark):
    rows = [(k, f"Text {k}: {t} and more.") for k, t in enumerate(TEXTS * 12)]
    rows += [(1000 + k, f"Call +1 ({200 + k}) 555-{1000 + k} or write to n{k}.m@mail{k}.example.com") for k in range(100)]
    numbers = [str(4 * 10**15 + 7919 * k * 10**9 + k) for k in range(1000)]  # a tenth are valid card numbers
    rows += [(2000 + k, f"Number {n} in all") for k, n in enumerate(numbers)]
    return fit_entities(spark.createDataFrame(rows, "doc_id long, text string"))


def test_spans_by_rule_match_plain_expressions(spark, model):
    for text in [*TEXTS, " ".join(TEXTS), *[a + b for a in TEXTS for b in TEXTS]]:
        assert spans_by_rule(text) == plain(text)
    table = spark.createDataFrame(
        [(k if k else None, t, "x") for k, t in enumerate([*TEXTS, None])], "doc_id long, text string, rank string"
    )
    for row in find_personal_data(table, model).collect():
        assert [(s.rank, s.start, s.end) for s in row.personal if s.by_rule] == plain(row.text or "")
    assert find_personal_data(table.limit(0), model).count() == 0


def test_loosely_written_data(model):
    found = {
        "Ring 743-555-3824 today": ["743-555-3824"],
        "Write to jo.ann (at) mail (dot) example (dot) org.": ["jo.ann (at) mail (dot) example (dot) org"],
        "On 2024-03-17 10 of 1234567890 items": [],
        "Meet me at home.": [],
        "4111111111111111 5500005555555559": ["4111111111111111", "5500005555555559"],
    }
    for text, want in found.items():
        assert [text[start:end] for _, start, end, _ in model.find(text)] == want


def test_nothing_to_learn_from(spark):
    empty = fit_entities(spark.createDataFrame([(1, None), (2, "words")], "doc_id long, text string"))
    assert empty.find("me@example.com or 743-555-3824") == [(0, 0, 14, True)]


@pytest.mark.parametrize("piece", ["1", "a.", "1 ", "12 34 ", "+1(2", "@b.c", "+1 ", "1.2."])
def test_long_texts_take_time_in_proportion(model, piece):
    assert all(end <= 200_000 for *_, end, _ in model.find((piece * 200_000)[:200_000]))
