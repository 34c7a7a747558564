"""Matching terms in texts of any length, with dictionaries of any size."""

import pytest

from talentscope.operators import classification as C


def vocabulary_of(spark, words):
    return spark.createDataFrame([(w, k + 1) for k, w in enumerate(words)], "word string, rank int")


def test_long_texts_and_long_terms(spark):
    long_term = "weld" * 375
    texts = [("a", "x" * 1_000_000 + "Pump"), ("b", "y" + long_term + "y"), ("c", long_term[:-1]), ("d", None), ("e", "")]
    df = spark.createDataFrame(texts, "id string, industry string")
    got = dict(C.match_vocabulary(df, vocabulary_of(spark, [long_term, "pump", "eldw"])).select("id", "matched_industry").collect())
    assert got == {"a": "pump", "b": long_term, "c": "eldw", "d": None, "e": None}


@pytest.mark.parametrize("at_once", [1, 2, 3, 100])
def test_a_dictionary_in_slices_gives_the_same_matches(spark, monkeypatch, at_once):
    monkeypatch.setattr(C, "TERMS_AT_ONCE", at_once)
    words = ["ship", "building", "ing", "s", "oil", "shipbuilding"]
    texts = ["Shipbuilding", "building", "fishing", "OIL", "gas", "none at all", "Shipbuilding"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, industry string")
    got = dict(C.match_vocabulary(df, vocabulary_of(spark, words)).select("id", "matched_industry").collect())
    assert got == {k: next((w for w in words if w in t.lower()), None) for k, t in enumerate(texts)}
