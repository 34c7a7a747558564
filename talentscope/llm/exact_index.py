"""Exact copies of texts, found through an extendible-hash index.

Texts are equal when identical after lower-casing A-Z; NULL counts as empty.
Every distinct text is an entry of the index, placed by the leading bits of
its 64-bit key. The directory starts with two buckets and doubles where a
bucket holds more than its share of entries, so buckets stay even at any
size. Entries are grouped by their bytes, copies first within each input
split, so a text that makes up a third of all rows moves as one row per split.
Different texts with one key are chained: they stay separate entries, told
apart by their SHA-256 and numbered within the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .columns import free_name

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all else unchanged; NULL as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def directory(entries: DataFrame, bucket_size: int, max_depth: int) -> list[tuple[int, int]]:
    """``(prefix, depth)`` of every bucket, after splitting overfull ones.

    Only counts per ``max_depth``-bit prefix reach the driver: at most
    ``2 ** max_depth`` numbers at any input size.
    """
    rows = entries.groupBy(F.shiftrightunsigned("key", 64 - max_depth).alias("p")).count().collect()
    counts = {r.p: r["count"] for r in rows}
    levels = [counts]
    for _ in range(max_depth):
        halves: dict[int, int] = {}
        for prefix, n in levels[-1].items():
            halves[prefix >> 1] = halves.get(prefix >> 1, 0) + n
        levels.append(halves)
    todo, buckets = [(0, 1), (1, 1)], []
    while todo:
        prefix, depth = todo.pop()
        if depth < max_depth and levels[max_depth - depth].get(prefix, 0) > bucket_size:
            todo += [(2 * prefix + 1, depth + 1), (2 * prefix, depth + 1)]
        else:
            buckets.append((prefix, depth))
    return buckets


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                bucket_size: int = 1_000_000, max_depth: int = 16) -> DataFrame:
    """One row per distinct text: ``bucket, key, sha, chain, keep_id, group_size``.

    ``keep_id`` is the largest id among the copies and ``chain`` the entry's
    number among the texts with its key. An empty table gives an empty index.
    """
    text = folded(F.col(text_column))
    entries = cut_lineage(
        docs.select(F.col(id_column).alias("id"), text.alias("body"))
        .groupBy(F.xxhash64("body").alias("key"), "body")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("body", 256).alias("sha"), "keep_id", "group_size"))
    buckets = directory(entries, bucket_size, max_depth)
    deepest = max(depth for _, depth in buckets)
    slots = [(slot, number) for number, (prefix, depth) in enumerate(buckets)
             for slot in range(prefix << (deepest - depth), (prefix + 1) << (deepest - depth))]
    table = docs.sparkSession.createDataFrame(slots, "slot long, bucket int")
    chained = (entries.groupBy("key").agg(F.sort_array(F.collect_list("sha")).alias("shas"))
               .where(F.size("shas") > 1))
    return (entries.withColumn("slot", F.shiftrightunsigned("key", 64 - deepest))
            .join(F.broadcast(table), "slot")  # at most 2 ** max_depth rows
            .join(chained, "key", "left")
            .select("bucket", "key", "sha",
                    F.coalesce(F.array_position("shas", F.col("sha")) - 1, F.lit(0)).alias("chain"),
                    "keep_id", "group_size"))


def group_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 **index_options) -> DataFrame:
    """One row per input row: its id, ``keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest id is kept. Rows that repeat an id
    together with its text share that row's answer.
    """
    index = build_index(docs, id_column, text_column, **index_options)
    body = folded(F.col(text_column))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(body).alias("key"),
                       F.sha2(body, 256).alias("sha"))
    return (rows.join(index, ["key", "sha"])
            .select(F.col("id").alias(id_column), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("sha").alias("text_sha256"), "bucket", "chain"))


def keep_decided(docs: DataFrame, decisions: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keep, once each, with all columns.

    ``decisions`` has the id, ``text_sha256`` and ``kept`` of every row.
    """
    decided = cut_lineage(decisions.select(F.col(id_column).alias("gone_id"), F.col("text_sha256").alias("gone_sha"), "kept"))
    gone = decided.where(~F.col("kept")).drop("kept")
    repeated = decided.where("kept").groupBy("gone_id", "gone_sha").count().where("count > 1").drop("count")
    sha = free_name(docs, "sha")
    marked = docs.withColumn(sha, F.sha2(folded(F.col(text_column)), 256))

    def joined(other: DataFrame, how: str) -> DataFrame:
        return marked.join(other, marked[id_column].eqNullSafe(other["gone_id"]) & (marked[sha] == other["gone_sha"]), how)

    if repeated.isEmpty():
        return joined(gone, "left_anti").drop(sha)
    once = joined(repeated, "left_semi").dropDuplicates([id_column, sha])
    return joined(gone.union(repeated), "left_anti").union(once).drop(sha)


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                **index_options) -> DataFrame:
    """``docs`` with one row per distinct text, all columns unchanged.

    Rows without an id stay only if none of their copies has one.
    """
    return keep_decided(docs, group_copies(docs, id_column, text_column, **index_options), id_column, text_column)
