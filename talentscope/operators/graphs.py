"""Connected groups of a pair list, as distributed label propagation.

Every node starts with its own id as label. In each round a node takes the
smallest label among its neighbours, hands it on to the node that its old
label names, and then takes the label of its label. Labels thereby cross whole
groups at once, so that even long chains settle in few rounds. Every round's
labels are checkpointed: the lineage stays short, and a lost executor
recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


class NotConvergedError(RuntimeError):
    """Labels still changed after the allowed number of rounds."""


def connected_groups(pairs: DataFrame, a: str, b: str, max_rounds: int = 200) -> DataFrame:
    """``node, group``: every node of ``pairs`` with the smallest node id of
    its connected group. Raises instead of returning unfinished groups."""
    # Both directions come from one read of the pairs, which may be costly to find.
    edges = cut_lineage(
        pairs.where(F.col(a) != F.col(b))
        .select(F.inline(F.array(F.struct(F.col(a).alias("src"), F.col(b).alias("dst")),
                                 F.struct(F.col(b).alias("src"), F.col(a).alias("dst"))))).distinct())
    labels = cut_lineage(edges.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("group"))
                         .withColumnRenamed("src", "node"))
    for _ in range(max_rounds):
        offered = (edges.join(labels.withColumnRenamed("node", "src"), "src")
                   .groupBy("dst").agg(F.min("group").alias("offer"))
                   .withColumnRenamed("dst", "node"))
        heard = labels.join(offered, "node").select(
            "node", F.col("group").alias("old"), F.least("group", "offer").alias("group"))
        handed_on = heard.groupBy(F.col("old").alias("node")).agg(F.min("group").alias("hook"))
        hooked = cut_lineage(heard.join(handed_on, "node", "left").select(
            "node", "old", F.least("group", "hook").alias("group")))
        via = hooked.select(F.col("node").alias("group"), F.col("group").alias("via"))
        settled = cut_lineage(hooked.join(via, "group").select(
            "node", "old", F.least("group", "via").alias("group")))
        labels = settled.select("node", "group")
        if settled.where(F.col("group") != F.col("old")).isEmpty():
            return labels
    raise NotConvergedError(f"groups not settled after {max_rounds} rounds")


def follow_to_end(links: DataFrame) -> DataFrame:
    """``node, last`` for links ``node, next``: where following them ends.

    Each node has one link at most, and links form no circle. Every step doubles
    how far a node has come, so few steps reach the end of a long chain.
    """
    links = links.select("node", F.col("next").alias("last"))
    while True:
        onward = links.select(F.col("node").alias("last"), F.col("last").alias("further"))
        moved = cut_lineage(links.join(onward, "last", "left"))
        links = moved.select("node", F.coalesce("further", "last").alias("last"))
        if moved.where(F.col("further").isNotNull()).isEmpty():
            return links
