"""Streams that stop and restart, with files out of order, repeated and late."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from talentscope.operators import changes as CH
from talentscope.operators.text import stopword_list
from talentscope.plans import queries as Q
from talentscope.sources.tables import read_table
from talentscope.streaming import jobs as J
from talentscope.streaming.merged import MergedTable

from .compare import bag, diff


def run_in_pieces(spark, df, folder, start):
    """Stream ``df`` in three slices, the newest first, the last one with rows
    of the first again. The job is started anew for each, and once for nothing."""
    slices = [df.where(F.pmod(F.hash(*df.columns), F.lit(3)) == i) for i in range(3)]
    slices[2] = slices[2].union(slices[0])
    for piece in slices:
        piece.coalesce(1).write.mode("append").parquet(str(folder / "in"))
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(str(folder / "in"))
        J.run_to_end(start(stream, str(folder / "out"), str(folder / "checkpoint")))
    J.run_to_end(start(stream, str(folder / "out"), str(folder / "checkpoint")))
    return str(folder / "out")


def same(got, expected):
    got, expected = got.collect(), expected.collect()
    assert expected and bag(got) == bag(expected), diff(got, expected)


def test_current_table_after_restarts(spark, tiny, tmp_path):
    base, changes = Q.applications(spark, tiny), Q.changes_feed(spark, tiny)
    out = run_in_pieces(spark, changes, tmp_path, lambda s, o, c: J.start_apply_changes(spark, base, s, o, c))
    same(J.current_table(spark, out), CH.apply_changes(base, changes))


def test_cleaned_rows_after_restarts(spark, tiny, tmp_path):
    apps, words = Q.applications(spark, tiny), stopword_list(read_table(spark, tiny, "stop_words"))
    groups = read_table(spark, tiny, "industry_groups")
    out = run_in_pieces(spark, apps, tmp_path, lambda s, o, c: J.start_clean_applications(spark, s, words, groups, o, c))
    same(J.cleaned_table(spark, out), J.clean_with_groups(apps.dropDuplicates(["application_id"]), words, groups))


def test_region_counts_after_restarts(spark, tiny, tmp_path):
    out = run_in_pieces(spark, Q.applications(spark, tiny), tmp_path, lambda s, o, c: J.start_region_counts(spark, s, o, c))
    same(J.region_counts(spark, out), Q.region_share(spark, tiny).select("region", "applications"))


def change(number, application, day, op="update", received=None):
    at = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    return number, application, op, at, at if received is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=received)


FEED = "change_id long, application_id long, op string, changed_at timestamp, received_at timestamp"


def test_changes_of_any_delay_count_on_their_day(spark, tmp_path):
    feed = spark.createDataFrame([change(1, 1, 300), change(2, 1, 0, " Delete ", 301), change(3, 9, 0, received=302),
                                  change(4, 1, 0, "merge"), change(5, 1, 0, None)], FEED)
    out = run_in_pieces(spark, feed, tmp_path, lambda s, o, c: J.start_daily_changes(spark, s, o, c))
    got = {(str(r.day), r.op): r.changes for r in J.daily_changes(spark, out).collect()}
    assert got == {("2024-10-27", "update"): 1, ("2024-01-01", "delete"): 1, ("2024-01-01", "update"): 1}


def test_stale_applications(spark, tmp_path):
    loaded = dt.datetime(2024, 1, 1)
    apps = spark.createDataFrame([(i, None if i == 6 else "x", loaded) for i in (1, 2, 3, 4, 5, 6, 6)],
                                 "application_id long, region string, loaded_at timestamp")
    feed = spark.createDataFrame([
        change(1, 2, 11), change(2, 3, 10), change(3, 4, 50, "delete"), change(4, 5, 5, received=99),
        change(5, 7, 1), change(6, 1, 95, "merge"), change(7, 8, 2, "merge", received=100)], FEED)
    out = run_in_pieces(spark, feed, tmp_path, lambda s, o, c: J.start_stale_applications(spark, apps, s, o, c))
    got = {r.application_id: r.quiet_days for r in J.stale_applications(spark, out).collect()}
    # 2 is a day short, 4 withdrew, 6 is blank, 7 and 8 were never loaded.
    assert got == {1: 100, 3: 90, 5: 95}


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "id", buckets=8)
    table.load(spark.range(100).withColumn("n", F.lit(0)))
    one = spark.createDataFrame([(5, 3), (5, 2)], "id long, n int")
    table.merge(one, 0)
    assert sorted(table.versions().values()) == [-1] * 7 + [0]
    table.merge(one, 0)  # the same batch again, after an interruption
    assert {r.id: r.n for r in table.read().collect()} == {i: 3 if i == 5 else 0 for i in range(100)}


@pytest.mark.parametrize("load", [True, False])
def test_empty_tables(spark, tmp_path, load):
    table = MergedTable(spark, str(tmp_path), "id", count_by=("n",))
    table.start("id long, n int")
    if load:
        table.merge(spark.createDataFrame([], "id long, n int"), 0)
    assert table.read().count() == 0 and table.counts("rows").collect() == []
