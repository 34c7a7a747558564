"""Frontier, anonymous release, spellings and database reads against plain versions."""

import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from talentscope.operators import anonymity, frontier, graphs, spellings
from talentscope.sources import tables


def test_frontier_keeps_exactly_the_unbeaten_rows(spark):
    draw = random.Random(5)
    rows = [(k, draw.randint(1, 30), draw.randint(1, 30) / 7, float(draw.randint(1, 30))) for k in range(600)]
    beats = lambda a, b: a[1] >= b[1] and a[2] >= b[2] and a[3] <= b[3] and a[1:] != b[1:]
    df = spark.createDataFrame(rows, "id int, size int, share double, pay double").repartition(7)
    kept = frontier.frontier(df, more=["size", "share"], less=["pay"])
    assert Counter(map(tuple, kept.collect())) == Counter(b for b in rows if not any(beats(a, b) for a in rows))
    assert frontier.frontier(df.limit(0), more=["size"]).count() == 0


def test_release_drops_details_until_groups_are_large(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["N", "S", None]), draw.choice([1, 2, 3, None]), draw.choice("mf"), draw.randint(1, 60)) for _ in range(300)]
    left, wanted = rows, Counter()
    for kept in (3, 2, 1, 0):
        groups = defaultdict(list)
        for row in left:
            groups[row[:kept]].append(row)
        left = []
        for names, found in groups.items():
            people = len({row[3] for row in found})
            if people >= 10:
                wanted[(*names, *[None] * (3 - kept), kept, len(found), people)] += 1
            else:
                left += found
    df = spark.createDataFrame(rows, "region string, band int, gender string, person int")
    released = anonymity.release_groups(df, ["region", "band", "gender"], "person", 10)
    assert Counter(map(tuple, released.collect())) == wanted


@pytest.mark.parametrize("a, b, near", [("north", "nrth", True), ("north", "norht", True), ("north", "notrh", True), ("north", "nxrth", True),
                                        ("north", "north", False), ("ab", "ba", True), ("", "a", True), ("abcd", "badc", False)])
def test_one_slip_and_shared_hashes(spark, a, b, near):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        spellings.one_slip(F.col("a"), F.col("b")).alias("slip"),
        F.arrays_overlap(spellings.one_letter_out(F.col("a")), spellings.one_letter_out(F.col("b"))).alias("shared")).first()
    assert row.slip == near and (row.shared or not near)


def test_links_are_followed_to_their_end(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(9)] + [(20, 21)], "node int, next int")
    assert dict(map(tuple, graphs.follow_to_end(links).collect())) == {**dict.fromkeys(range(9), 9), 20: 21}


def database(table, low, high, n):
    """Stands in for a session connected to a database; notes how the table was read."""
    reads = []

    def jdbc(url, asked, **how):
        reads.append((asked, how))
        return SimpleNamespace(first=lambda: (low, high, n)) if asked.startswith("(SELECT") else table

    return SimpleNamespace(read=SimpleNamespace(jdbc=jdbc)), reads


def test_database_reads_are_shared_by_the_keys_range():
    session, reads = database("rows", 11, 5_000_010, 2_500_001)
    assert tables.read_jdbc(session, "url", "apps", {"user": "u"}, "id") == "rows"
    assert "MIN(id)" in reads[0][0] and "FROM apps" in reads[0][0]
    how = reads[1][1]
    assert (how["column"], how["lowerBound"], how["upperBound"], how["numPartitions"]) == ("id", 11, 5_000_011, 3)
    for empty in (None, "id"):
        session, reads = database("rows", None, None, 0)
        tables.read_jdbc(session, "url", "apps", {}, empty)
        assert "column" not in reads[-1][1]


def test_a_database_table_is_cleaned_like_a_stored_one(spark, tiny, tmp_path):
    from talentscope.plans import cleaning, queries

    apps = queries.applications(spark, tiny)
    session, reads = database(apps, 1, 400, 400)
    words = queries.stopwords(spark, tiny)
    run = cleaning.clean_database_table(session, "url", "apps", {}, "application_id", words, str(tmp_path / "a"))
    same = cleaning.run_cleaning(apps, words, str(tmp_path / "b"), show_preview=False)
    assert len(reads) == 2 and Counter(run.cleaned.collect()) == Counter(same.cleaned.collect())
