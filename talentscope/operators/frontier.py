"""Sites that no other beats in every respect."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import MID_LEVEL_YEARS
from ..functions.labels import in_range


def locality_profile(apps: DataFrame, mid_level=MID_LEVEL_YEARS) -> DataFrame:
    """``region, locality, applications, mid_level_share, median_salary`` of every locality.

    Applications are counted per salary first, so a large locality is counted in parallel.
    """
    by_salary = apps.groupBy("region", "locality", F.col("salary").cast("double").alias("salary")).agg(
        F.count("*").alias("applications"), F.count_if(in_range("years_experience", *mid_level)).alias("mid_level"))
    return by_salary.groupBy("region", "locality").agg(
        F.sum("applications").alias("applications"), (F.sum("mid_level") / F.sum("applications")).alias("mid_level_share"),
        F.percentile("salary", F.lit(0.5), F.col("applications")).alias("median_salary"))


def unbeaten(values: np.ndarray) -> np.ndarray:
    """Which rows no other row beats: at least as high in every column, and higher in one."""
    points, which = np.unique(-values, axis=0, return_inverse=True)
    kept = np.zeros(len(points), bool)
    best = np.empty((0, values.shape[1]))
    for k, point in enumerate(points):  # whatever beats a point comes before it
        if not (best <= point).all(axis=1).any():
            kept[k] = True
            best = np.vstack([best, point])
    return kept[which.reshape(-1)]


def frontier(sites: DataFrame, more=(), less=()) -> DataFrame:
    """Rows of ``sites`` that no other beats, where ``more`` columns should be high
    and ``less`` columns low. Rows equal in all of them stay together; NULLs must
    have been removed.

    Every partition first drops what its own rows beat. One task then compares
    what is left, hardly more than the result.
    """
    def keep(batches):
        rows = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if rows is not None and len(rows):
            values = np.column_stack([*(rows[c].to_numpy().astype(float) for c in more), *(-rows[c].to_numpy().astype(float) for c in less)])
            yield from rows.filter(pa.array(unbeaten(values))).to_batches()

    return sites.mapInArrow(keep, sites.schema).repartition(1).mapInArrow(keep, sites.schema)
