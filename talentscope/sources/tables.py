"""Reading the source tables.

Tables are Parquet folders or files named ``<folder>/<name>.parquet``. The
scan keeps Parquet's column pruning and filter pushdown; nothing is cast or
trimmed on the way in.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..config import REQUIRED_COLUMNS

log = logging.getLogger("talentscope")


class MissingColumnsError(ValueError):
    """The input lacks columns the job cannot run without."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan that came out in fewer partitions than the cluster
    has cores, so CPU-heavy text work runs in parallel.

    Large inputs already arrive in many file splits and pass through
    untouched, without a shuffle.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's splits.
        return df
    if current < target:
        return df.repartition(target)
    return df


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Fail when a required column is missing; names match exactly."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"missing required columns: {missing}")
    return df


def load_applications(spark: SparkSession, folder: str, name: str = "applications",
                      required=REQUIRED_COLUMNS, report: bool = True,
                      spread_rows: bool = True) -> DataFrame:
    """Read the applications table as stored and check its required columns.

    The schema is the stored one; rows, repeats and blank rows are unchanged.
    With ``spread_rows`` a scan with fewer splits than cores is spread out.
    With ``report`` the row and column counts are logged (one count job).
    """
    df = require_columns(read_table(spark, folder, name), required)
    if spread_rows:
        df = spread(df)
    if report:
        log.info("loaded %s: %d rows, %d columns", name, df.count(), len(df.columns))
    return df


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict, column: str | None = None,
              rows_per_task: int = 1_000_000, fetch_size: int = 10000) -> DataFrame:
    """Read a whole database table over JDBC.

    With ``column``, a numeric key, many tasks share the read: the database is
    asked for the key's range and the number of rows, and each task reads an
    equal part of that range. Without it, or if the table has no keys, one task
    reads everything. Rows without a key are read by the first task.
    """
    props = {"fetchsize": str(fetch_size), **properties}
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    asked = f"(SELECT MIN({column}) AS low, MAX({column}) AS high, COUNT(*) AS n FROM {table}) bounds"
    low, high, n = spark.read.jdbc(url, asked, properties=props).first()
    if low is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(low), upperBound=int(high) + 1,
                           numPartitions=min(int(high) - int(low) + 1, -(-int(n) // rows_per_task)), properties=props)
