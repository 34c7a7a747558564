"""Ranks, shares and top-k that never pull an unbounded set into one task.

* ``rank_by_count`` gives tie-sharing ranks from a histogram of the counted
  values. There are at most sqrt(2N) distinct counts among groups whose
  counts add up to N, so the histogram is small even for billions of rows.
* ``sequence_rank`` numbers rows 1, 2, ... in a total order with a
  distributed range sort plus per-partition offsets.
* ``top_k`` and ``top_k_per_group`` cut by per-partition (or per-salt)
  candidates before the final, bounded ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def share_of_total(df: DataFrame, count_col: str, name: str = "share",
                   within=()) -> DataFrame:
    """``count / sum(count)``, overall or per ``within`` group.

    The overall total is a scalar subquery (its own small aggregate job), not
    a window over one partition.
    """
    if within:
        totals = df.groupBy(*within).agg(F.sum(count_col).alias("__total"))
        return (df.join(totals, list(within))
                .withColumn(name, F.col(count_col) / F.col("__total")).drop("__total"))
    total = df.select(F.sum(count_col)).scalar()
    return df.withColumn(name, F.col(count_col) / total)


def rank_by_count(df: DataFrame, value: str, name: str = "rank", within=()) -> DataFrame:
    """``rank = 1 + number of rows (in the same ``within`` group) with a larger
    ``value````; equal values share a rank."""
    hist = df.groupBy(*within, value).agg(F.count(F.lit(1)).alias("__n"))
    above = (Window.partitionBy(*within).orderBy(F.desc(value))
             .rowsBetween(Window.unboundedPreceding, -1))
    hist = hist.select(*within, value,
                       (F.coalesce(F.sum("__n").over(above), F.lit(0)) + 1).cast("int").alias(name))
    return df.join(hist, [*within, value])


def sequence_rank(df: DataFrame, order, name: str = "rank",
                  partitions: int | None = None, dtype: str = "int") -> DataFrame:
    """Number rows 1, 2, ... by ``order`` (which must be a total order).

    Rows are range-partitioned and sorted in parallel; each partition counts
    its rows, and the small table of per-partition offsets (one row per
    partition) is broadcast back. Range partitioning splits a heavy run of
    equal leading keys across partitions, so no task holds a hot group.

    The sorted partitions are checkpointed once: range bounds come from a
    sample whose rows depend on shuffle order, so recomputing them for the
    counts and for the positions could place rows differently.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [_c(o) for o in order]
    placed = (cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    placed = placed.withColumn("__pos", F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33))
    sizes = placed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__off"))
    return (placed.join(F.broadcast(offsets), "__pid")
            .withColumn(name, (F.col("__off") + F.col("__pos") + 1).cast(dtype))
            .drop("__pid", "__mid", "__pos", "__off"))


def top_k(df: DataFrame, order, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` numbered 1..k.

    ``orderBy().limit()`` keeps k rows per partition and merges them, so the
    final numbering sees at most k rows.
    """
    order = [_c(o) for o in order]
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, within, order, k: int, name: str = "rank",
                    salt_by=None, salts: int = 16) -> DataFrame:
    """The first ``k`` rows of every ``within`` group by ``order``.

    With ``salt_by`` (a column that spreads a group's rows, such as the item
    name) a first pass keeps the top k of each (group, salt) slice, so a
    group holding most rows is cut in parallel; the exact top k of the group
    is always among those candidates.
    """
    within = list(within)
    order = [_c(o) for o in order]
    if salt_by is not None:
        salted = df.withColumn("__salt", F.pmod(F.xxhash64(_c(salt_by)), F.lit(salts)))
        w1 = Window.partitionBy(*within, "__salt").orderBy(*order)
        df = (salted.withColumn("__r", F.row_number().over(w1))
              .where(F.col("__r") <= k).drop("__r", "__salt"))
    w = Window.partitionBy(*within).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)
