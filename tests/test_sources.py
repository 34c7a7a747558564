"""Reading, exporting and previewing tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from talentscope.sources import export as EX
from talentscope.sources import tables as TB

from .compare import bag

# Made-up text with characters that break naive CSV handling.
AWKWARD = [
    (1, 'He said "hi", then left', dt.datetime(2024, 3, 1, 12, 0, 0, 123456), 5),
    (2, "line one\nline two\r\nthree", dt.datetime(2024, 3, 2), None),
    (3, "  padded\t", None, 0),
    (4, "", dt.datetime(2024, 3, 3), -1),
    (5, None, dt.datetime(2024, 3, 4), 7),
    (6, "zoë, naïve; 日本", dt.datetime(2024, 3, 5), 8),
    (6, "zoë, naïve; 日本", dt.datetime(2024, 3, 5), 8),
]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_export_round_trip_is_exact(spark, fmt):
    df = spark.createDataFrame(AWKWARD, "id long, text string, at timestamp, n int")
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    EX.export_table(df.limit(2), path, fmt).collect()
    back = EX.export_table(df, path, fmt)  # a rerun replaces the first output
    assert back.columns == df.columns
    assert bag(back.collect()) == bag(df.collect())


def test_preview_returns_at_most_n_rows_of_the_input(spark):
    df = spark.createDataFrame(AWKWARD, "id long, text string, at timestamp, n int")
    rows = EX.preview(df, 3, show=False).collect()
    assert len(rows) == 3 and not (bag(rows) - bag(df.collect()))
    ordered = EX.preview(df, 2, order_by=["id"], show=True).collect()
    assert [r.id for r in ordered] == [1, 2]


def test_load_applications_checks_required_columns(spark, tiny):
    df = TB.load_applications(spark, tiny)
    assert df.count() == spark.read.parquet(TB.table_path(tiny, "applications")).count()
    folder = tempfile.mkdtemp(prefix="apps-")
    spark.read.parquet(TB.table_path(tiny, "applications")).drop("summary").write.parquet(
        TB.table_path(folder, "applications"))
    with pytest.raises(TB.MissingColumnsError):
        TB.load_applications(spark, folder, report=False)


def test_spread_only_splits_narrow_scans(spark, tiny):
    df = spark.read.parquet(TB.table_path(tiny, "applications"))
    assert TB.spread(df, 4).rdd.getNumPartitions() >= 4
    wide = df.repartition(6)
    assert TB.spread(wide, 4) is wide
