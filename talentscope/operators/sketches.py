"""Bounded-memory summaries: heavy hitters and near-duplicate sets.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``capacity``
counters per task, updated batch by batch with vectorised pandas counts, and
adds the per-task summaries up. Every estimate undercounts by at most
N / (capacity + 1), whatever the data.

``similar_sets`` finds word sets with high Jaccard similarity by banded MinHash:
``bands`` groups of ``rows_per_band`` minimum hashes; two sets meet when a whole
band agrees. Where common words make many unlike sets meet, their sizes and
small sketches rule out nearly all pairs inside the task, and never a similar
one. The rest are verified with their exact similarity, so no returned pair is
below the threshold. Identical sets are grouped first, so a set shared by many
applications is hashed and compared once.
"""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, work_path, write_and_read
from .graphs import connected_groups

#: Pairs of sets compared together by one task, which bounds its memory.
PAIRS_AT_ONCE = 1 << 19


def _misra_gries_partition(column: str, capacity: int):
    def summarise(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf[column].value_counts()
            counts = counts.add(batch, fill_value=0) if len(counts) else batch.astype("int64")
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"item": counts.index.astype(str), "estimate": counts.values.astype("int64")})
    return summarise


def heavy_hitters(items: DataFrame, column: str, capacity: int = 1000) -> DataFrame:
    """``item, estimate`` for the items that survive the per-task summaries;
    each estimate is within N / (capacity + 1) below the true count."""
    summaries = items.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _misra_gries_partition(column, capacity), "item string, estimate long")
    return summaries.groupBy("item").agg(F.sum("estimate").alias("estimate"))


def _hash_family(n: int, seed: int = 20240101):
    """``n`` odd multipliers and offsets for multiply-shift hashing."""
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 2**63, size=n, dtype=np.uint64)
    return a, b


def _minhashes(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """``n`` minimum hashes per set. ``words`` holds the 64-bit word hashes of
    all sets, each from its place in ``starts`` on; sets must not be empty."""
    a, b = _hash_family(n)
    return np.stack([np.minimum.reduceat((x * words + y) >> np.uint64(1), starts) for x, y in zip(a, b)], axis=1)


def _band_rows(bands: int, rows_per_band: int):
    """For batches of ``set_id, set``: one row per set and band.

    ``bucket`` is the same for sets that agree on all hashes of a band. ``low``
    and ``high`` are a 128-bit sketch: every word flips one bit, so two sketches
    differ in no more bits than their sets do in words.
    """
    factors = _hash_family(rows_per_band + 1, seed=7)[0]

    def run(batches):
        for batch in batches:
            sets = batch["set"]
            sizes = sets.value_lengths().to_numpy().astype(np.int32)
            if not len(sizes):
                continue
            words = sets.flatten().to_numpy().view(np.uint64)
            starts = np.cumsum(sizes) - sizes
            least = _minhashes(words, starts, bands * rows_per_band).reshape(-1, bands, rows_per_band)
            buckets = np.broadcast_to(np.arange(bands, dtype=np.uint64), least.shape[:2]) * factors[-1]
            for k in range(rows_per_band):
                buckets = (buckets ^ (buckets >> np.uint64(29)) ^ least[:, :, k]) * factors[k]
            bit = np.uint64(1) << (words >> np.uint64(58))
            upper = (words >> np.uint64(57)) & np.uint64(1) == 1
            low, high = (np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), starts) for half in (~upper, upper))
            rows = np.repeat(np.arange(len(sizes)), bands)
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets.ravel().view(np.int64)), batch["set_id"].take(pa.array(rows)), pa.array(sizes[rows]),
                 pa.array(low.view(np.int64)[rows]), pa.array(high.view(np.int64)[rows])],
                ["bucket", "set_id", "size", "low", "high"])

    return run


def _close_pairs(threshold: float):
    """For band rows ordered by bucket and size: the pairs ``a, b`` of a bucket
    whose sizes and sketches allow a similarity of ``threshold``.

    Only sets that later ones can still be similar to are kept from batch to
    batch, and pairs are compared a bounded number at a time.
    """
    apart = (1 - threshold) / (1 + threshold)  # most words two similar sets differ in, per word of both

    def run(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            old = held.num_rows if held else 0
            rows = pa.Table.from_batches([held, batch] if old else [batch]).combine_chunks()
            bucket, size = rows["bucket"].to_numpy(), rows["size"].to_numpy()
            low, high = (rows[c].to_numpy().view(np.uint64) for c in ("low", "high"))  # signed bits count otherwise
            run_no = np.cumsum(np.append(0, bucket[1:] != bucket[:-1])) << 32
            first = np.searchsorted(run_no + size, run_no + np.ceil(threshold * size - 1e-6).astype(np.int64))
            later = np.arange(old, len(size))
            ends = np.cumsum(later - first[later])
            start = 0
            while start < len(later):
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
                part = later[start:stop]
                counts = part - first[part]
                b = np.repeat(part, counts)
                a = np.arange(len(b)) + np.repeat(first[part] - (np.cumsum(counts) - counts), counts)
                bits = np.bitwise_count(low[a] ^ low[b]).astype(np.int32) + np.bitwise_count(high[a] ^ high[b])
                near = np.flatnonzero(bits <= apart * (size[a] + size[b]) + 1e-6)
                if len(near):
                    ids = rows["set_id"].combine_chunks()
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(a[near])), ids.take(pa.array(b[near]))], ["a", "b"])
                start = stop
            held = rows.slice(first[-1]).to_batches()[0]

    return run


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_sets(df: DataFrame, key: str, words: str, threshold: float = 0.8,
                 bands: int = 20, rows_per_band: int = 5, min_words: int = 5):
    """``(members, links)`` of the distinct ``words`` sets of ``df``.

    ``members`` has one row per key, however often ``df`` repeats it: ``set_id``
    (the smallest key with the same set) and ``key``. ``links`` has one row ``a, b, similarity`` per two
    different sets whose Jaccard similarity is at least ``threshold``, named by
    their ``set_id``. Copies thus cost one row each, however many there are.

    With 20 bands of 5 hashes, a pair at similarity 0.8 is found with
    probability 1 - (1 - 0.8^5)^20 > 0.9995, and a pair at 0.3 meets with
    probability under 5%.
    """
    spark, kind = df.sparkSession, df.schema[key].dataType.simpleString()
    # Exploding one array lets Spark split the words once, not again for every use of the set.
    hashed = (df.select(F.col(key).alias("key"), F.explode(F.array(F.sort_array(F.array_distinct(
                  F.transform(words, lambda w: F.xxhash64(w)))))).alias("set"))
              .where(F.size("set") >= min_words)
              .withColumns({"digest": F.xxhash64("set"), "check": F.xxhash64(F.reverse("set"))}))
    same = Window.partitionBy("digest", "check").orderBy("key")
    # Parquet keeps a repeated word hash once per file section. Of equal sets, one is kept.
    named = write_and_read(
        hashed.withColumns({"set_id": F.first("key").over(same), "place": F.row_number().over(same),
                            "before": F.lag("key").over(same)})
        .where((F.col("place") == 1) | (F.col("key") != F.col("before")))
        .select("set_id", "key", F.when(F.col("place") == 1, F.col("set")).alias("set")),
        work_path(spark, f"word-sets-{uuid4().hex}"))
    distinct_sets = named.where(F.col("set").isNotNull()).select("set_id", "set")
    close = (distinct_sets.mapInArrow(_band_rows(bands, rows_per_band),
                                      f"bucket long, set_id {kind}, size int, low long, high long")
             .repartition("bucket").sortWithinPartitions("bucket", "size")
             .mapInArrow(_close_pairs(threshold), f"a {kind}, b {kind}"))
    links = (close.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
             .join(distinct_sets.select(F.col("set_id").alias("a"), F.col("set").alias("set_a")), "a")
             .join(distinct_sets.select(F.col("set_id").alias("b"), F.col("set").alias("set_b")), "b")
             .select("a", "b", jaccard(F.col("set_a"), F.col("set_b")).alias("similarity"))
             .where(F.col("similarity") >= threshold))
    return named.select("set_id", "key"), links


def near_duplicate_sets(df: DataFrame, key: str, words: str, **options) -> DataFrame:
    """All pairs ``key_a < key_b`` of similar sets with their ``similarity``;
    ``options`` as in :func:`similar_sets`. The number of pairs grows with the
    square of a group of copies: use :func:`near_duplicate_groups` for those."""
    members, links = similar_sets(df, key, words, **options)
    left = members.select(F.col("set_id").alias("a"), F.col("key").alias("x"))
    right = members.select(F.col("set_id").alias("b"), F.col("key").alias("y"))
    same = (left.join(right, F.col("a") == F.col("b")).where(F.col("x") < F.col("y"))
            .select("x", "y", F.lit(1.0).alias("similarity")))
    across = links.join(left, "a").join(right, "b").select("x", "y", "similarity")
    return same.unionByName(across).select(
        F.least("x", "y").alias("key_a"), F.greatest("x", "y").alias("key_b"), "similarity")


def near_duplicate_groups(df: DataFrame, key: str, words: str, **options) -> DataFrame:
    """``key, group_id, group_size`` for every key whose set has a near
    duplicate; chains of similar sets are one group, named by its smallest key."""
    members, links = similar_sets(df, key, words, **options)
    linked = connected_groups(links, "a", "b").withColumnRenamed("node", "set_id")
    placed = cut_lineage(members.join(linked, "set_id", "left").select(
        F.col("key").alias(key), F.coalesce("group", "set_id").alias("group_id")))
    sizes = (placed.groupBy("group_id").agg(F.count("*").alias("group_size"))
             .where(F.col("group_size") > 1))
    return placed.join(sizes, "group_id").select(key, "group_id", "group_size")
