"""Join documents whose word shingles overlap by at least a given share.

Every distinct text gets MinHash signatures, one per tree of an LSH forest. A
tree is a prefix trie: texts that agree on the first hashes of a signature
share a node. A search would shorten the matched prefix step by step until it
finds enough; a join must serve all texts at once, so the prefix is shortened
from its longest until a pair exactly at the threshold shares a node in some
tree with the wanted probability. Texts under one node are compared exactly on
their shingles, each pair in one tree only.

Copies count as one text until the end. A node with many texts is cut into
blocks, and pairs of blocks are compared in separate tasks; what leaves a task
is one row per text with its number of links, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graphs import connected_groups
from ..session import cut_lineage
from .exact_index import folded, keep_decided
from .texthash import U64, distinct, mix, shingles, slices, words

TREES = 24
LONGEST_PREFIX = 8
#: Most shingles and most texts of a block.
BLOCK_SHINGLES = 1_000_000
BLOCK_TEXTS = 2_000
NO_ID = -(1 << 63)


def prefix_length(threshold: float, recall: float, trees: int = TREES, longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix with which a pair at ``threshold`` meets in one of
    ``trees`` trees with probability ``recall`` or more."""
    for length in range(longest, 0, -1):
        if 1 - (1 - threshold ** length) ** trees >= recall:
            return length
    return 1


def text_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes and the offsets between texts."""
    values, _, offsets = distinct(*shingles(*words(texts), size))
    return values, offsets


def signatures(texts: pa.Array, size: int, length: int, trees: int = TREES) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the node of each tree, and the number of shingles.

    Texts without words share all their nodes, and no other text does.
    """
    values, offsets = text_shingles(texts, size)
    short = (values & U64(0xFFFFFFFF)).astype(np.uint32)
    draws = mix(np.arange(1, trees * length + 1, dtype=U64))
    factor, salt = (draws & U64(0xFFFFFFFF)).astype(np.uint32) | np.uint32(1), (draws >> U64(32)).astype(np.uint32)
    least = np.full((len(texts), trees * length), 0xFFFFFFFF, np.uint32)
    for i in np.flatnonzero(np.diff(offsets)):
        for a in range(offsets[i], offsets[i + 1], 1 << 14):  # bounds memory for long texts
            part = short[a:min(a + (1 << 14), offsets[i + 1]), None]
            np.minimum(least[i], ((part ^ salt) * factor).min(axis=0), out=least[i])
    nodes = np.zeros((len(texts), trees), U64)
    for k in range(length):
        nodes = mix(nodes * U64(31) + least[:, k::length].astype(U64) + U64(1))
    return nodes.view(np.int64), np.diff(offsets)


def compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links among the texts of one block, or between those of two.

    ``group`` has ``text_no, copies, block, first, second, tree, nodes,
    shingles``. Returns each linked text's number of links, copies included,
    that no earlier tree has found, and the smallest text it is connected to.
    """
    group = group.drop_duplicates("text_no").sort_values("text_no", ignore_index=True)
    n, between = len(group), group["first"][0] != group["second"][0]
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets], np.float64)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes.astype(np.int64))
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = max(256, min(8192, (16 << 20) // n))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((n, width), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    if between:
        block = group["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    nodes, new = np.stack(group["nodes"].to_numpy()), linked.copy()
    for earlier in range(int(group["tree"][0])):
        new &= (nodes[:, None, earlier] != nodes[None, :, earlier]) | (nodes[:, None, earlier] == 0)
    root = np.arange(n)
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], n).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    keep = linked.any(axis=1)
    numbers = group["text_no"].to_numpy()
    return pd.DataFrame({"text_no": numbers[keep], "links": (new @ group["copies"].to_numpy().astype(np.float64)).astype(np.int64)[keep],
                         "root": numbers[root][keep]})


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.8,
                shingle_words: int = 5, recall: float = 0.999) -> DataFrame:
    """One row per input row: id, ``class_id, links, copies, text_sha256``.

    ``class_id`` is the smallest id among all documents connected by links,
    ``links`` the number of other documents at or above ``threshold``, and
    ``copies`` how many of all have the same text. Case of A-Z and white space
    do not matter. A text of fewer than ``shingle_words`` words is one shingle;
    texts without words are linked to each other only if equal. NULL counts as
    empty.
    """
    length = prefix_length(threshold, recall)

    def sketch(batches):
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                nodes, sizes = signatures(part["text"], shingle_words, length)
                yield pa.RecordBatch.from_arrays([part["id"], part["sha"], pa.array(sizes.astype(np.int64)), pa.array(list(nodes), pa.list_(pa.int64()))],
                                                 ["id", "sha", "size", "nodes"])

    def rows() -> DataFrame:
        body = folded(F.col(text_column))
        return docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.sha2(body, 256).alias("sha"), body.alias("text"))

    sketches = cut_lineage(rows().mapInArrow(sketch, "id long, sha string, size long, nodes array<long>"))
    texts = cut_lineage(sketches.groupBy("sha").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("nodes").alias("nodes")))
    texts = cut_lineage(texts.withColumn("text_no", F.monotonically_increasing_id()))

    forest = texts.where("size > 0").select("text_no", "size", F.posexplode("nodes").alias("tree", "node"))
    # The same texts often share a node in many trees: the first such tree is enough.
    shared = (forest.groupBy("tree", "node").agg(F.count("*").alias("n"), F.sum("size").alias("total"), F.min("text_no").alias("least"),
                                                 F.bit_xor(F.xxhash64("text_no")).alias("members")).where("n > 1")
              .groupBy("n", "total", "least", "members").agg(F.min(F.struct("tree", "node")).alias("at")))
    blocks = F.greatest(F.ceil(F.col("total") / BLOCK_SHINGLES), F.ceil(F.col("n") / BLOCK_TEXTS)).cast("int")
    shared = shared.select("at.*", blocks.alias("blocks"))
    met = forest.join(shared, ["tree", "node"]).groupBy("text_no").agg(F.collect_list(F.struct("tree", "node", "blocks")).alias("met"))
    asked = cut_lineage(texts.join(met, "text_no").select("text_no", "id", "sha", "copies", "met"))

    def read(batches):
        for batch in batches:
            for a, b in slices(batch["text"]):
                part = batch.slice(a, b - a)
                values, offsets = text_shingles(part["text"], shingle_words)
                sets = [values[i:j].tobytes() for i, j in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([part["text_no"], part["copies"], part["met"], pa.array(sets, pa.binary())],
                                                 ["text_no", "copies", "met", "shingles"])

    met_type = "array<struct<tree: int, node: long, blocks: int>>"
    sets = rows().join(asked, ["id", "sha"]).select("text_no", "copies", "met", "text").mapInArrow(
        read, f"text_no long, copies long, met {met_type}, shingles binary")
    nodes = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.coalesce(
        F.get(F.filter("met", lambda m: m["tree"] == t), F.lit(0))["node"], F.lit(0)))
    block = F.pmod(F.xxhash64("text_no"), F.col("m.blocks")).cast("int")
    pairs = (sets.withColumn("nodes", nodes).select("text_no", "copies", "nodes", "shingles", F.explode("met").alias("m"))
             .withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("m.blocks") - 1)))
             .select("text_no", "copies", "nodes", "shingles", "block", F.col("m.tree").alias("tree"), F.col("m.node").alias("node"),
                     F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    found = cut_lineage(pairs.groupBy("tree", "node", "first", "second").applyInPandas(
        lambda group: compare(group, threshold), "text_no long, links long, root long"))

    groups = connected_groups(found, "text_no", "root")
    names = (texts.select("text_no", "id", "sha", "copies")
             .join(groups.withColumnRenamed("node", "text_no"), "text_no", "left")
             .join(found.groupBy("text_no").agg(F.sum("links").alias("links")), "text_no", "left")
             .withColumn("group", F.coalesce("group", "text_no")))
    names = cut_lineage(names)
    heads = names.groupBy("group").agg(F.min("id").alias("class_id"))
    named = names.join(heads, "group").select("sha", "class_id", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    real = F.when(F.col("id") != NO_ID, F.col("id"))
    return (sketches.select("id", "sha").join(named, "sha")
            .select(real.alias(id_column), F.when(F.col("class_id") != NO_ID, F.col("class_id")).alias("class_id"),
                    "links", "copies", F.col("sha").alias("text_sha256")))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one document of every class, the one with the smallest id."""
    groups = near_groups(docs, id_column, text_column, **options)
    return keep_decided(docs, groups.withColumn("kept", F.col(id_column).eqNullSafe(F.col("class_id"))), id_column, text_column)
