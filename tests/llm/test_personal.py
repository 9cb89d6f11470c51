"""What the trees find beyond the patterns. All names and numbers are made up for the test."""

import random

import pytest

from tripwise.llm import personal


@pytest.fixture(scope="module")
def detector(spark):
    """Learned from texts that hold personal data only in the forms that the patterns know."""
    dice, texts = random.Random(5), []
    for i in range(300):
        number = lambda n: "".join(dice.choice("0123456789") for _ in range(n))
        card = next(c for c in iter(lambda: number(16), None) if personal.passes_luhn(c))
        found = [f"user{i}.{number(2)}@host{i % 9}.example.org", f"+1 ({number(3)}) 555-{number(4)}", card]
        texts.append((i, f"some words {dice.choice(found)} and more of them, then {dice.choice(found)}."))
    return personal.fit_detector(spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string"))


@pytest.mark.parametrize("text, found", [
    ("please call (555) 010-1234 today", "(555) 010-1234"),
    ("please call 212-555-0188 today", "212-555-0188"),
    ("write to ann.lee (at) mail (dot) example (dot) org today", "ann.lee (at) mail (dot) example (dot) org"),
])
def test_unknown_forms_are_found(detector, text, found):
    assert [(text[s.start:s.end], exact) for s, exact in detector.spans(text)] == [(found, False)]


@pytest.mark.parametrize("text", ["order 8035551234 was shipped", "on 2023-01-15 10:22 we met", "paid 1 234 567 890 in all",
                                  "about 3.14159265358979 of it", "we sold 5 @ 3.50 each", ""])
def test_plain_numbers_are_left_alone(detector, text):
    assert detector.spans(text) == []


def test_two_fits_are_the_same(spark):
    rows = [(i, f"call +1 (212) 555-{i:04d} or {i}{i}{i}00 now") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, other = (personal.fit_detector(d, max_candidates=2000) for d in (docs, docs.orderBy("text").repartition(7)))
    assert one.least == other.least and one.least[3] <= 1
