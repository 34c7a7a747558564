"""Reconciling hand-assigned industry labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import KEY_COLUMN

OTHER_CATEGORY = "Other"


def canonical_category(labels: DataFrame, groups: DataFrame, column: str = "category",
                       other: str = OTHER_CATEGORY) -> DataFrame:
    """Spell ``column`` as in ``groups`` (trimmed, case-insensitive match);
    anything else becomes ``other``."""
    spellings = (groups.select(F.col("category").alias("__spelled"))
                 .union(labels.sparkSession.createDataFrame([(other,)], "__spelled string"))
                 .withColumn("__match", F.lower(F.trim("__spelled")))
                 .groupBy("__match").agg(F.min("__spelled").alias("__spelled")))
    out = labels.withColumn("__match", F.lower(F.trim(column))).join(spellings, "__match", "left")
    return out.withColumn(column, F.coalesce("__spelled", F.lit(other))).drop("__match", "__spelled")


def label_agreement(labels: DataFrame, groups: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """One row per labelled application: ``labels`` (distinct label rows),
    ``category`` (most frequent; ties to the latest label, then the
    alphabetically first category) and ``agreed`` (all labels the same)."""
    rows = canonical_category(labels.dropDuplicates(), groups)
    per_cat = rows.groupBy(key, "category").agg(
        F.count(F.lit(1)).alias("__n"), F.max("labelled_at").alias("__latest"))
    pick = F.struct((-F.col("__n")).alias("a"), (-F.unix_micros("__latest")).alias("b"),
                    F.col("category").alias("category"))
    return per_cat.groupBy(key).agg(
        F.sum("__n").alias("labels"),
        F.min(pick)["category"].alias("category"),
        (F.count(F.lit(1)) == 1).alias("agreed"),
    )


def reviewer_scores(labels: DataFrame, groups: DataFrame, key: str = KEY_COLUMN) -> DataFrame:
    """Per reviewer: ``labels`` (distinct label rows), ``compared`` (those on
    applications that someone else labelled too), ``agreeing`` (those for which
    someone else chose the same category) and ``share`` of the compared ones,
    NULL without any."""
    rows = canonical_category(labels.dropDuplicates(), groups)
    others = rows.groupBy(key).agg(F.countDistinct("labelled_by").alias("__all"))
    same = rows.groupBy(key, "category").agg(F.countDistinct("labelled_by").alias("__same"))
    return (rows.join(others, key).join(same, [key, "category"])
            .groupBy("labelled_by")
            .agg(F.count(F.lit(1)).alias("labels"), F.count_if(F.col("__all") > 1).alias("compared"),
                 F.count_if(F.col("__same") > 1).alias("agreeing"))
            .withColumn("share", F.try_divide("agreeing", "compared")))
