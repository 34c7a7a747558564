"""Release counts in as much detail as hides every single person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def release_groups(apps: DataFrame, details, person: str, least: int) -> DataFrame:
    """``*details, kept, applications, people``: groups of at least ``least`` people.

    ``apps`` has one row per application. Those that share all ``details`` are
    released if they are enough people. The others lose the last detail and are
    grouped again among themselves, and so on until none is left.
    """
    details = list(details)
    rest = cut_lineage(apps.groupBy(*details, person).agg(F.count("*").alias("n")))
    kinds = {f.name: f.dataType for f in rest.schema}
    released = None
    for kept in range(len(details), -1, -1):
        names = details[:kept]
        groups = cut_lineage(rest.groupBy(*names).agg(F.sum("n").alias("applications"), F.count_distinct(person).alias("people"))
                             .where(F.col("people") >= least))
        found = groups.select(*names, *(F.lit(None).cast(kinds[c]).alias(c) for c in details[kept:]),
                              F.lit(kept).alias("kept"), "applications", "people")
        released = found if released is None else released.unionByName(found)
        if kept:
            taken = groups.select(*(F.col(c).alias(f"taken_{c}") for c in names))
            same = [F.col(c).eqNullSafe(F.col(f"taken_{c}")) for c in names]
            rest = cut_lineage(rest.join(taken, same, "left_anti"))
    return released
