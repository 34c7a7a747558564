"""How long applicants stay available."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .changes import version_rows

DAY = 86_400_000_000  # microseconds


def pool_retention(pool: DataFrame, applications: DataFrame, changes: DataFrame, key: str = "application_id") -> DataFrame:
    """``region, day, present, withdrawn, staying`` for ``pool`` (``key, region, loaded_at``).

    ``staying`` is the estimated share of a region's applicants who are still
    available after that many days (Kaplan-Meier): those who have not withdrawn
    yet count as present for as long as they were watched. There is a row for
    day 0 and for every later day with a withdrawal.
    """
    versions = version_rows(applications, changes, key=key)
    left = versions.where("is_deleted").select(key, F.col("valid_from").alias("left_at"))
    end = versions.agg(F.max("valid_from").alias("end"))
    stay = F.greatest(F.floor((F.unix_micros(F.coalesce("left_at", "end")) - F.unix_micros("loaded_at")) / DAY), F.lit(0)).cast("int")
    days = (pool.join(left, key, "left").join(F.broadcast(end))  # one row
            .groupBy("region", stay.alias("day")).agg(F.count("*").alias("stays"), F.count("left_at").alias("withdrawn")))
    first = days.select("region").distinct().select("region", F.lit(0).alias("day"), *(F.lit(0).cast("long").alias(c) for c in ("stays", "withdrawn")))
    days = days.unionByName(first).groupBy("region", "day").agg(F.sum("stays").alias("stays"), F.sum("withdrawn").alias("withdrawn"))
    by_day = Window.partitionBy("region").orderBy("day")  # a region has one row a day
    present = F.sum("stays").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    rows = days.withColumn("present", present).where("day = 0 or withdrawn > 0")
    staying = F.product(1 - F.col("withdrawn") / F.col("present")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("region", "day", "present", "withdrawn", staying.alias("staying"))
