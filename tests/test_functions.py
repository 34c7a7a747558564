"""Column expressions on hand-built values, including awkward ones."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from talentscope.functions import text as T
from talentscope.functions import validation as V

STOP = ["the", "and", "of", "it", "a", "in"]


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("value,expected", [
    ("zoë van-dyke 3rd", "Zo Vandyke Rd"),
    ("sql, c++,java", "Sql Cjava"),
    (" aB  cD\teF", " Ab  Cd\tef"),
    ("12345", ""),
    (None, None),
    ("ÉCOLE école", "Cole Cole"),
])
def test_normalized_text(spark, value, expected):
    assert one(spark, T.normalized_text, value) == expected


# Addresses are made up for the test.
@pytest.mark.parametrize("value,expected", [
    ("A.b+c@Example.co.uk", "A.b+c@Example.co.uk"),
    ("a@example.com,b@example.com", "unknown"),
    ("user@host", "unknown"),
    (" a@example.com", "unknown"),
    ("a@example.com\n", "a@example.com\n"),
    ("a@example.com\r\n", "unknown"),
    ("a@example.com\n\n", "unknown"),
    ("ü@example.com", "unknown"),
    ("", "unknown"),
    (None, "unknown"),
])
def test_valid_email(spark, value, expected):
    assert one(spark, V.valid_email, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("11-50", "11-50"), ("10001+", "10001+"), ("5-", "5-"), ("1+2", "1+2"), ("50-11", "50-11"),
    ("200", "200"), ("1,000", "Unknown"), ("Nov-50", "Unknown"), (" 51-200", "Unknown"),
    ("50\n", "Unknown"), ("", "Unknown"), (None, "Unknown"), ("1--2", "Unknown"),
])
def test_valid_size_range(spark, value, expected):
    assert one(spark, V.valid_size_range, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("0000", "0000"), ("1999", "1999"), ("1999.0", "Unknown"), ("99", "Unknown"),
    ("", "Unknown"), ("c. 1990", "Unknown"), ("1990\n", "Unknown"), (None, "Unknown"),
])
def test_valid_year(spark, value, expected):
    assert one(spark, V.valid_year, value) == expected


def test_size_rule_on_integer_column(spark):
    assert one(spark, V.valid_size_range, 50, "int") == "50"


@pytest.mark.parametrize("value,limit,expected", [
    ("x" * 34, 34, "x" * 34), ("x" * 35, 34, "Unknown"), (None, 34, None), ("é" * 34, 34, "é" * 34),
])
def test_capped(spark, value, limit, expected):
    assert one(spark, lambda c: V.capped(c, limit), value) == expected


def test_industry_clean_and_split(spark):
    assert one(spark, T.industry_clean, "Oil & Gas (R&D)") == "oil  gas rd"
    assert one(spark, lambda c: T.split_words(c), "\toil  gas\n") == ["oil", "gas"]
    assert one(spark, lambda c: T.split_words(c), "") == []
    assert one(spark, lambda c: T.split_words(c), None) is None


def test_without_words_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["oil", "and", "oil", "it"],), (None,)], "x array<string>")
    got = [r[0] for r in df.select(T.without_words("x", STOP)).collect()]
    assert got == [["oil", "oil"], None]


@pytest.mark.parametrize("value,expected", [
    ("The SQL! sql; node.js x,y", ["sql!", "sql", "nodejs", "xy"]),
    ("oil gas", ["oil", "gas"]),
    ("oil\x1cgas pipe", ["oil", "gas", "pipe"]),
    (None, []),
    ("the and of", []),
])
def test_keyword_words(spark, value, expected):
    assert one(spark, lambda c: T.keyword_words(c, STOP), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("Weld, weld; WELD. pipe pipe zinc arc", ["weld", "pipe", "arc"]),
    ("the and of", []),
    (None, []),
    ("Unknown", ["unknown"]),
    ("d c", ["c", "d"]),
    ("z z y y x", ["y", "z", "x"]),
])
def test_top_frequent(spark, value, expected):
    assert one(spark, lambda c: T.top_frequent(T.keyword_words(c, STOP), 3), value) == expected


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c", "dd", "é", "Z"]), max_size=30),
                min_size=1, max_size=20))
def test_top_frequent_matches_counting(spark, arrays):
    from collections import Counter

    def expected(words):
        counts = Counter(words)
        return [w for w, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))][:3]

    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, x array<string>")
    got = dict(df.select("i", T.top_frequent("x", 3)).collect())
    assert got == {i: expected(a) for i, a in enumerate(arrays)}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ 9é-\t\n,@.x+")), max_size=25),
                min_size=1, max_size=30))
def test_rules_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    for rule in (T.normalized_text, V.valid_email, V.valid_size_range, V.valid_year):
        once = df.select(rule(F.col("x")).alias("x"))
        twice = once.select(rule(F.col("x")).alias("x"))
        assert once.collect() == twice.collect()


def test_normalized_text_can_collapse_spaces(spark):
    def collapse(c):
        return T.normalized_text(c, collapse_spaces=True)
    assert one(spark, collapse, "  greater \t london ") == "Greater London"
    assert one(spark, collapse, "12") == ""
