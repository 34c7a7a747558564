"""Fingerprints whose agreement estimates how alike two texts are.

A text is a bag of words weighted by how often they occur. Consistent weighted
sampling draws, for each of ``size`` positions, one word with a chance in
proportion to its weight, such that two texts draw alike with a probability
equal to their generalised Jaccard similarity: the sum of the smaller weights
over the sum of the larger ones. The random numbers of a word depend only on
the word, so fingerprints from any machine or run can be compared.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texthash import U64, distinct, mix, slices, words

#: Positions of a fingerprint; the standard error of a likeness of 0.6 is 0.04.
SIZE = 128
#: Rows of the table of random numbers. A word's step and size come from two
#: rows, so two words share both about once in 270 million pairs.
ROWS = 1 << 14


@lru_cache(2)
def _random_rows(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per row and position: step, shift, log size, and step * (shift - 1)."""
    index = np.arange(ROWS * size, dtype=U64).reshape(ROWS, size)

    def uniform(stream: int) -> np.ndarray:
        return ((mix(index * U64(5) + U64(stream)) >> U64(11)).astype(np.float64) + 0.5) / (1 << 53)

    step = -np.log(uniform(0) * uniform(1))  # gamma with shape 2
    shift = uniform(2)
    log_size = np.log(-np.log(uniform(3) * uniform(4)))
    return tuple(x.astype(np.float32) for x in (step, shift, log_size, step * (shift - 1)))


def fingerprints(texts: pa.Array, size: int = SIZE) -> np.ndarray:
    """A row of ``size`` 16-bit samples per text. Texts without words are
    alike among themselves and unlike all others."""
    return np.concatenate([np.zeros((0, size), np.uint16),
                           *(_draw(texts.slice(a, b - a), size) for a, b in slices(texts))])


def _draw(texts: pa.Array, size: int) -> np.ndarray:
    terms, counts, offsets = distinct(*words(texts))
    step, shift, log_size, single = _random_rows(size)
    one = (terms % U64(ROWS)).astype(np.int64)
    two = (terms // U64(ROWS) % U64(ROWS)).astype(np.int64)
    out = np.zeros((len(texts), size), np.uint16)
    for i in np.flatnonzero(np.diff(offsets)):
        least = np.full(size, np.inf, np.float32)
        for a in range(offsets[i], offsets[i + 1], ROWS):  # bounds memory for long texts
            b = min(a + ROWS, offsets[i + 1])
            value = single[one[a:b]]  # the general formula below, for a count of one
            many = np.flatnonzero(counts[a:b] > 1)
            if len(many):
                at = one[a:b][many]
                weight = np.log(counts[a:b][many]).astype(np.float32)[:, None]
                level = np.floor(weight / step[at] + shift[at])
                value[many] = step[at] * (shift[at] - level - 1)
            value += log_size[two[a:b]]
            np.minimum(least, value.min(axis=0), out=least)
        # The smallest value depends on the word and its level alone, so it also names the sample.
        out[i] = (mix(least.view(np.uint32).astype(U64)) >> U64(48)).astype(np.uint16) | np.uint16(1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal samples, row by row."""
    return (a == b).mean(axis=1)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the start of ``following``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


RESULT = ("id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def fingerprint_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      ranges: int | None = None, size: int = SIZE) -> DataFrame:
    """Fingerprints of every text and of an edited version, with likenesses.

    The edit puts the start of the next document, by id, in place of the last
    quarter; the last document is followed by the first. Texts move once, to
    ranges of ids; the first document of a range is also sent to the range
    before it. NULL texts count as empty, rows that share an id follow each
    other by text, and rows without an id come first.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)))
    cuts = docs.select(key.alias("key")).agg(
        F.min("key").alias("least"), F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5], 20_000).alias("cuts")).first()
    if cuts.least is None:
        return spark.createDataFrame([], RESULT).withColumnRenamed("id", id_column)
    firsts = np.array(sorted({cuts.least, *cuts.cuts}), np.int64)

    @F.pandas_udf("array<int>")
    def destinations(keys: pd.Series) -> pd.Series:
        values = keys.to_numpy(np.int64)
        home = np.searchsorted(firsts, values, "right") - 1
        leads = firsts[home] == values
        return pd.Series([[h, (h - 1) % len(firsts)] if lead else [h] for h, lead in zip(home.tolist(), leads.tolist())])

    moved = (docs.select(key.alias("key"), F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
             .select("id", "key", "text", F.posexplode(destinations("key")).alias("guest", "range"))
             .repartition(ranges, "range").sortWithinPartitions("range", "guest", "key", "text")
             .select("id", "guest", "text"))

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table]).combine_chunks()
            held = table.slice(len(table) - 1)
            texts = table["text"].combine_chunks()
            texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
            for a, b in slices(texts.slice(0, len(texts) - 1)):
                yield _compare(table["id"].slice(a, b - a), table["guest"].slice(a, b - a), texts.slice(a, b - a + 1), size)

    return moved.mapInArrow(run, RESULT).withColumnRenamed("id", id_column)


def _compare(ids: pa.ChunkedArray, guests: pa.ChunkedArray, texts: pa.Array, size: int) -> pa.RecordBatch:
    """Results for all but the last of ``texts``, without the guests."""
    own = np.flatnonzero(guests.to_numpy() == 0)
    plain = texts.to_pylist()
    changed = [edited(plain[i], plain[i + 1]) for i in own]
    both = pa.concat_arrays([texts, pa.array(changed, texts.type)])
    marks = fingerprints(both, size)
    here, following, after = marks[own], marks[own + 1], marks[len(texts):]
    return pa.RecordBatch.from_arrays([
        ids.combine_chunks().take(pa.array(own)) if not isinstance(ids.combine_chunks(), pa.ChunkedArray) else pa.array(ids.to_pylist(), pa.int64()).take(pa.array(own)),
        pa.array([len(plain[i]) for i in own], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
        pa.array([m.tobytes().hex() for m in here], pa.string()), pa.array([m.tobytes().hex() for m in after], pa.string()),
        pa.array(likeness(here, after), pa.float64()), pa.array(likeness(here, following), pa.float64())],
        ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
