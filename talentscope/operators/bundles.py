"""Items that often occur together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def frequent_bundles(holders: DataFrame, items: str, least_share: float, total: int) -> DataFrame:
    """``bundle, size, applications, share, lift`` of every set of two or more
    ``items`` that at least ``least_share`` of ``total`` rows hold together.

    ``items`` is an array of different names; rows without any may be left out.
    """
    least = least_share * total * (1 - 1e-9)  # rounding must not lose a set that has just enough
    names = holders.select(F.explode(items).alias("name")).groupBy("name").count().where(F.col("count") >= least)
    # Only frequent items can be in a bundle; they number 1 / least_share times a row's items at most.
    frequent = sorted(r.name for r in names.collect())
    baskets = cut_lineage(holders.select(F.filter(items, lambda i: i.isin(frequent)).alias("items")).where(F.size("items") > 0))
    if not frequent:
        return baskets.select(F.lit("").alias("bundle"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("applications"),
                              F.lit(0.0).alias("share"), F.lit(0.0).alias("lift")).limit(0)
    model = FPGrowth(minSupport=min(1.0, least / baskets.count()), itemsCol="items").fit(baskets)
    found = cut_lineage(model.freqItemsets.where(F.col("freq") >= least))
    single = {r["items"][0]: r.freq / total for r in found.where(F.size("items") == 1).collect()}
    shares = F.create_map(*(F.lit(x) for pair in single.items() for x in pair))
    chance = F.aggregate("items", F.lit(1.0), lambda product, item: product * shares[item])
    share = F.col("freq") / F.lit(total)
    return found.where(F.size("items") > 1).select(
        F.array_join(F.array_sort("items"), ", ").alias("bundle"), F.size("items").alias("size"), F.col("freq").alias("applications"),
        share.alias("share"), (share / chance).alias("lift"))
