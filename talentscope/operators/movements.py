"""How each region's talent pool changes from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import CHANGE_FIELDS, KEY_COLUMN
from ..functions.labels import label
from ..session import cut_lineage
from .changes import application_history
from .common import any_of, blank, q

_DAY = 86_400_000_000  # microseconds


def _time_of_day(t: str) -> Column:
    return F.pmod(F.unix_micros(t), F.lit(_DAY))


def _day(t: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone is."""
    return F.date_from_unix_date(((F.unix_micros(t) - _time_of_day(t)) / F.lit(_DAY)).cast("int"))


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _next_month_start(t: str) -> Column:
    """Number of the first month that starts at ``t`` or later."""
    on_start = (F.dayofmonth(_day(t)) == 1) & (_time_of_day(t) == 0)
    return _month(_day(t)) + F.when(on_start, 0).otherwise(1)


def _named(**fields) -> Column:
    return F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in fields.items()])


def pool_versions(applications: DataFrame, changes: DataFrame, fields=CHANGE_FIELDS,
                  key: str = KEY_COLUMN) -> DataFrame:
    """Versions of every application with only its region and whether it holds
    any value (``filled``, else NULL)."""
    base = applications.select(key, "loaded_at", "region",
                               F.when(~blank(applications), True).alias("filled"))
    feed = changes.select("change_id", key, "op", "changed_at", "region",
                          F.when(any_of(q(f).isNotNull() for f in fields), True).alias("filled"))
    return application_history(base, feed, ("region", "filled"), key)


def regional_pool_movements(applications: DataFrame, changes: DataFrame,
                            key: str = KEY_COLUMN) -> DataFrame:
    """Per month and region: ``opening``, ``joined``, ``moved_in``,
    ``moved_out``, ``withdrawn`` and ``closing`` applications.

    Only entries into a region and exits from it are kept, each at the month
    start that first sees it. An entry and an exit of one application at the same
    month start are a move. Rows therefore follow the number of versions, not
    applications times months.
    """
    versions = cut_lineage(pool_versions(applications, changes, key=key))
    first, last = versions.agg(F.min(_month(_day("valid_from"))), F.max(_month(_day("valid_from")))).first()
    first, end = (0, 0) if first is None else (first, last + 1)
    stays = (versions.where(~F.col("is_deleted") & F.col("filled"))
             .select(key, label("region").alias("region"), F.lit(None).cast("string").alias("none"),
                     _next_month_start("valid_from").alias("enters"),
                     F.coalesce(_next_month_start("valid_to"), F.lit(end + 1)).alias("leaves"))
             .where(F.col("enters") < F.col("leaves")))
    steps = (stays.select(key, F.inline(F.array(
                 _named(at="enters", came_to="region", left="none"),
                 _named(at="leaves", came_to="none", left="region"))))
             .where(F.col("at") <= end)
             .groupBy(key, "at").agg(F.max("came_to").alias("came_to"), F.max("left").alias("left"))
             .where(~F.col("came_to").eqNullSafe(F.col("left"))))
    moves = F.col("came_to").isNotNull() & F.col("left").isNotNull()
    sides = steps.select("at", F.inline(F.array(
        _named(region="came_to", change=F.lit(1), moved=moves),
        _named(region="left", change=F.lit(-1), moved=moves)))).where(F.col("region").isNotNull())
    entered, moved = F.col("change") > 0, F.col("moved")
    counts = cut_lineage(sides.groupBy("region", "at").agg(
        F.sum("change").alias("change"),
        F.count_if(entered & ~moved).alias("joined"), F.count_if(entered & moved).alias("moved_in"),
        F.count_if(~entered & moved).alias("moved_out"), F.count_if(~entered & ~moved).alias("withdrawn")))
    months = counts.select("region").distinct().withColumn(
        "at", F.explode(F.sequence(F.lit(first), F.lit(end))))
    so_far = Window.partitionBy("region").orderBy("at")
    closing = F.sum("change").over(so_far)
    return (months.join(counts, ["region", "at"], "left").fillna(0)
            .withColumn("closing", closing).withColumn("opening", F.col("closing") - F.col("change"))
            .where((F.col("at") > first) & ((F.col("opening") > 0) | (F.col("closing") > 0)))
            .select(F.add_months(F.lit("1970-01-01").cast("date"), F.col("at") - 1 - 1970 * 12).alias("month"),
                    "region", "opening", "joined", "moved_in", "moved_out", "withdrawn", "closing"))
