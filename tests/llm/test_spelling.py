"""Spelling variants against a brute-force comparison of all words."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from talentscope.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(texts, shortest, least):
    lower = (re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in texts if t)
    counts = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= least}
    rows = {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        form = others[0][1] if others and -others[0][0] >= 10 * n else None
        rows[word] = [form, word, n, len(others), counts.get(form)]
    for word, row in rows.items():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {(word, *row) for word, row in rows.items()}


def made_up_texts(seed, alphabet, longest, words):
    """Random words of few letters, so that many are one edit apart."""
    choose = random.Random(seed)
    known = ["".join(choose.choices(alphabet, k=choose.randint(1, longest))) for _ in range(words)]
    return [" ".join(word for word in known for _ in range(int(choose.paretovariate(0.4)) % 3000)) for _ in range(3)]


@pytest.mark.parametrize("alphabet, longest, shortest", [("ab", 9, 3), ("aBéÉ", 6, 1), ("stone", 8, 7)])
def test_variants_match_brute_force(spark, monkeypatch, alphabet, longest, shortest):
    monkeypatch.setattr(spelling, "BLOCK", 64)
    texts = [*made_up_texts(len(alphabet), alphabet, longest, 300), None, "", "1 2", "x" * 5000 + " " + "x" * 5000 + "y"]
    docs = spark.createDataFrame([(t, "n") for t in texts], "text string, word string").repartition(3)
    found = spelling.spelling_variants(docs, shortest, 1)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert Counter(map(tuple, found.collect())) == Counter(expected(texts, shortest, 1))


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 64)
    words = sorted({"prefix" + a + b + "suffix" for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"})
    vocabulary = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    counts = spelling.near_words(vocabulary, 7).groupBy("word").agg(F.sum("n_near").alias("n")).collect()
    assert {r.word: r.n for r in counts} == dict.fromkeys(words, 30)


def test_near_pairs_of_no_words():
    letters, sizes = spelling._letters(pa.array(["abc"]))
    assert [len(rows) for rows in spelling.near_pairs(letters, sizes, letters, sizes)] == [0, 0]


def test_forms_are_followed_to_the_last(spark):
    forms = spark.createDataFrame([(chr(97 + k), chr(98 + k)) for k in range(12)], "word string, root string")
    assert {r.root for r in spelling.last_forms(forms).collect()} == {"m"}


def test_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
