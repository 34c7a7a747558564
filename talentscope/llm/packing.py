"""Pack tokenised documents into as few fixed-length sequences as possible.

Only how often each piece length occurs decides the packing, so it is planned
on a histogram with one entry per length, whatever the number of documents.
From the longest length down, the gap left by a piece is looked up among the
lengths and the sums of two and three lengths; combinations that fill it
exactly are used up in bulk, as often as their pieces last. What is left is
packed best-fit. Pieces are then numbered within their length on the cluster
and meet the planned places of that length by number.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

#: The vocabulary's published split pattern, with possessive repeats, which
#: match the same and do not backtrack.
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")
END_OF_TEXT = "<|endoftext|>"
#: Tasks among which the numbering of one length is divided.
NUMBERING_PARTS = 256
PIECES = "row long, id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(2)
def load_tokenizer(ranks_file: str):
    """The byte-level BPE tokenizer of a rank file, once per Python process."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def pieces_of(ids: np.ndarray, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full ones after a shorter first."""
    first = len(ids) % capacity or capacity
    return [(0, min(first, len(ids)))] + [(s, capacity) for s in range(first, len(ids), capacity)]


def tokenize_pieces(docs: DataFrame, ranks_file: str, capacity: int, end_id: int = 0,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's pieces: row number, id, place, length and checksum."""

    def run(batches):
        tokenizer = load_tokenizer(ranks_file)
        for batch in batches:
            out = []
            for row, key, text in zip(batch["row"].to_pylist(), batch["id"].to_pylist(), batch["text"]):
                ids = np.append(tokenizer.encode_to_numpy(text.as_py(), allowed_special="all"), end_id).astype("<u4")
                out += [(row, key, k, s, n, zlib.crc32(ids[s:s + n]))
                        for k, (s, n) in enumerate(pieces_of(ids, capacity))]
            columns = zip(*out) if out else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["row", "id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text")).mapInArrow(run, PIECES)


def plan_sequences(available: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, repeats)`` of sequences that use every available piece once.

    The plan has a number of entries bounded by the number of lengths, not by
    the number of pieces.
    """
    left = Counter({n: c for n, c in available.items() if c > 0})
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(combination: tuple[int, ...]) -> bool:
        need = Counter(combination)
        times = min(left[n] // k for n, k in need.items())
        if times <= 0:
            return False
        plan.append((combination, times))
        for n, k in need.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
        return True

    for longest in sorted(left, reverse=True):
        if longest in left and longest == capacity:
            use((longest,))
        while longest in left:
            gap = capacity - longest
            if gap in left and use((longest, gap)):
                continue
            if not _fill(longest, gap, left, use):
                break
    _best_fit(left, capacity, plan)
    return plan


def _fill(longest: int, gap: int, left: Counter, use) -> bool:
    """Use one combination of two or three more lengths that fills ``gap``."""
    lengths = np.array(sorted(n for n in left if n < gap), dtype=np.int64)
    if not len(lengths):
        return False
    present = np.zeros(gap + 1, bool)
    present[lengths] = True
    # Pairs: the second length is the exact complement of the first.
    pairs = lengths[present[gap - lengths] & (2 * lengths >= gap)][::-1]
    for a in pairs:
        if use((longest, int(a), int(gap - a))):
            return True
    # Triples: two lengths index their sum, the third is its complement.
    for a in lengths[::-1]:
        rest = gap - a
        if 3 * a < gap:
            break
        b = lengths[(lengths <= a) & (lengths < rest)]
        b = b[present[rest - b] & (2 * b >= rest)]
        for x in b[::-1]:
            if use((longest, int(a), int(x), int(rest - x))):
                return True
    return False


def _best_fit(left: Counter, capacity: int, plan: list) -> None:
    """Fill each sequence with the longest piece that still fits, in bulk."""
    lengths = sorted(left)
    while lengths:
        chosen, room = [], capacity
        taken: Counter = Counter()
        at = len(lengths) - 1
        while at >= 0:
            n = lengths[at]
            fit = min(room // n, left[n] - taken[n])
            if fit:
                chosen += [n] * fit
                taken[n] += fit
                room -= n * fit
            at = min(at, bisect_right(lengths, room)) - 1
        times = min(left[n] // k for n, k in taken.items())
        plan.append((tuple(chosen), times))
        for n, k in taken.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
                lengths.pop(bisect_left(lengths, n))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id, offset``; ``pieces`` has ``row, piece, length``.

    An empty table stays empty.
    """
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("row", "piece"), F.lit(NUMBERING_PARTS))
    keyed = cut_lineage(pieces.withColumn("part", part))
    counts = keyed.groupBy("length", "part").count()
    available = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    # Places of each length, as ranges: the k-th piece of a length goes to range start <= k < start + size.
    ranges, first, used = [], 0, Counter()
    for lengths, times in plan_sequences(available, capacity):
        offset = 0
        for length in lengths:
            ranges.append((length, used[length], times, first, offset))
            used[length] += times
            offset += length
        first += times
    # Pieces are numbered within a length by part, so a frequent length is spread over many tasks.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.withColumn("base", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    within = Window.partitionBy("length", "part").orderBy("row", "piece")
    numbered = (keyed.withColumn("k", F.row_number().over(within) - 1).join(bases, ["length", "part"])
                .withColumn("k", F.col("k") + F.col("base")))
    places = spark.createDataFrame(ranges, "length long, since long, times long, first long, offset long")
    placed = numbered.join(F.broadcast(places), [  # a few places per length, so bounded by the capacity
        numbered["length"] == places["length"], F.col("k") >= F.col("since"),
        F.col("k") < F.col("since") + F.col("times")])
    return placed.select(*(numbered[c] for c in pieces.columns),
                         (F.col("first") + F.col("k") - F.col("since")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: id, ``piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids followed by ``end_id``. Only documents longer
    than ``capacity`` are cut. NULL texts count as empty: one token. Repeated
    rows are packed as separate documents.
    """
    pieces = cut_lineage(tokenize_pieces(docs, ranks_file, capacity, end_id, id_column, text_column))
    return pack(pieces, capacity).select(F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32",
                                         "sequence_id", "offset")
