"""Handing tables to reporting tools, and looking at a few rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("talentscope")


# On reading CSV, only an unquoted empty field is NULL: the parser reports it
# as this marker, while a quoted "" stays ''. A text consisting of exactly this
# character would read back as NULL; Parquet has no such limit.
CSV_READ_NULL = "\u0000"


def export_table(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by=()) -> DataFrame:
    """Write ``df`` to ``path``, replacing a previous run's output, and read
    it back.

    Parquet keeps types, '' versus NULL and any text exactly. CSV gets a
    header row, quotes every value that needs it, keeps edge spaces and
    writes NULL as an empty unquoted field (so '' stays distinct), and is read
    back with the original schema and multi-line records.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
        back = spark.read.parquet(path)
    elif fmt == "csv":
        opts = dict(header=True, escape='"', quoteAll=False,
                    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                    emptyValue='""', nullValue=None,
                    timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        writer.options(**{k: v for k, v in opts.items() if v is not None}).csv(path)
        back = (spark.read.schema(df.schema)
                .options(header=True, escape='"', multiLine=True,
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                         nullValue=CSV_READ_NULL, emptyValue="",
                         timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
                .csv(path))
    else:
        raise ValueError(f"unsupported format: {fmt}")
    return back.select(*df.columns)


def preview(df: DataFrame, n: int = 10, order_by=None, show: bool = True) -> DataFrame:
    """The first ``n`` rows, untruncated. Without ``order_by`` which rows is
    not fixed; with it the choice is repeatable (a distributed top-n). With
    ``show`` the rows (at most ``n``) are logged in full."""
    rows = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    if show:
        for row in rows.collect():
            log.info("preview: %s", row.asDict())
    return rows
