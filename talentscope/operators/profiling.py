"""Profiles of the raw table: shape, NULLs per column, what cleaning removes.

Each profile is one aggregate, i.e. one pass over the table with map-side
partial aggregation, however many columns it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import EARLY_DROP_COLUMNS, KEY_COLUMN, LOAD_COLUMNS
from .common import blank, q
from .validation import rule_failures


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (bigint) and ``columns`` (int)."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.lit(len(df.columns)).cast("int").alias("columns"))


def _null_aggregates(df: DataFrame):
    return [F.count_if(q(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]


def _unpivot_null_counts(row_df: DataFrame, names) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
               for i, c in enumerate(names)]
    return row_df.select(F.inline(F.array(*entries)))


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name`` as stored and ``null_count``.

    Counts NULL only: '' and whitespace are values.
    """
    return _unpivot_null_counts(df.agg(*_null_aggregates(df)), df.columns)


def cleaning_audit(df: DataFrame, drop=EARLY_DROP_COLUMNS, keep=LOAD_COLUMNS) -> DataFrame:
    """How many blank rows and unused columns the first cleaning step removes.

    Only columns of ``drop`` that the table really has count as removed.
    """
    removed = len([c for c in df.columns if c in set(drop)])
    before = len(df.columns)
    return df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(blank(df, keep)).alias("blank_rows"),
    ).select(
        "rows_before", "blank_rows",
        (F.col("rows_before") - F.col("blank_rows")).alias("rows_after"),
        F.lit(before).cast("int").alias("columns_before"),
        F.lit(removed).cast("int").alias("columns_removed"),
        F.lit(before - removed).cast("int").alias("columns_after"),
    )


def raw_profile(df: DataFrame, drop=EARLY_DROP_COLUMNS, keep=LOAD_COLUMNS):
    """The NULL profile and the cleaning audit from a single pass.

    Returns ``(null_counts_df, cleaning_audit_df)`` computed from one
    collected aggregate row (one number per column, so its size is bounded
    by the schema, not the data).
    """
    spark = df.sparkSession
    row = df.agg(F.count(F.lit(1)).alias("rows_before"),
                 F.count_if(blank(df, keep)).alias("blank_rows"),
                 *_null_aggregates(df)).first()
    nulls = spark.createDataFrame(
        [(c, int(row[f"n{i}"])) for i, c in enumerate(df.columns)],
        "column_name string, null_count bigint")
    removed = len([c for c in df.columns if c in set(drop)])
    before = len(df.columns)
    audit = spark.createDataFrame(
        [(int(row["rows_before"]), int(row["blank_rows"]),
          int(row["rows_before"]) - int(row["blank_rows"]), before, removed, before - removed)],
        "rows_before bigint, blank_rows bigint, rows_after bigint, "
        "columns_before int, columns_removed int, columns_after int")
    return nulls, audit


def _flags(df: DataFrame, key: str, keep):
    """``key, flags`` and the ``(section, item)`` that each flag stands for: a
    NULL in a column, or a failed field rule."""
    tests = {("nulls", c): q(c).isNull() for c in df.columns}
    tests |= {("invalid", "blank"): blank(df, keep)}
    tests |= {("invalid", name): failed for name, failed in rule_failures(df)}
    return df.select(key, F.array(*tests.values()).alias("flags")), list(tests)


def profile_changed_table(current: DataFrame, loaded: DataFrame, key: str = KEY_COLUMN,
                          keep=LOAD_COLUMNS) -> DataFrame:
    """``section, item, found, introduced`` for a table after changes.

    ``found`` counts the rows of ``current`` that are NULL in a column or fail a
    field rule, ``introduced`` those of them that did not in ``loaded``. Both
    tables have the same columns and one row per ``key``. Rows are compared by
    one array of flags each, so the join moves no texts.
    """
    now, items = _flags(current, key, keep)
    before, _ = _flags(loaded.select(*map(q, current.columns)), key, keep)
    both = now.join(before.withColumnRenamed("flags", "before"), key)
    counts = []
    for i, (section, item) in enumerate(items):
        flag = F.get("flags", F.lit(i))
        counts.append(F.struct(F.lit(section).alias("section"), F.lit(item).alias("item"),
                               F.count_if(flag).alias("found"),
                               F.count_if(flag & ~F.get("before", F.lit(i))).alias("introduced")))
    audit = cleaning_audit(current, keep=keep)
    facts = [F.struct(F.lit("audit").alias("section"), F.lit(c).alias("item"), q(c).cast("long").alias("found"),
                      F.lit(None).cast("long").alias("introduced")) for c in audit.columns]
    return (both.agg(F.array(*counts).alias("rows")).select(F.inline("rows"))
            .unionByName(audit.select(F.inline(F.array(*facts)))))
