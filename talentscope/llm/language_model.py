"""Log-probabilities of texts under a word n-gram model of a whole corpus.

The model predicts each word, and the end of a text, from up to two words
before. It interpolates: what the counts of an n-gram lack after a discount is
made up by the shorter one, down to smoothed word frequencies.

Every n-gram counts, however rare, so the model grows with the corpus and is
never in one place. It is a trie whose levels are cut into ranges of numbers in
which an n-gram's context comes first, so its relatives are its neighbours.
Slices of the texts send each range the n-grams they hold, sorted and in
Elias-Fano form, some five bytes each. The range adds up counts, looks up every
n-gram among its relatives, and answers with the three small whole numbers that
make its probability. Each slice then scores its texts from the answers.
"""

from __future__ import annotations

import zlib
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_path, write_and_read
from .texthash import U64, mix, words

DISCOUNT = 0.75
#: Texts of one slice, and bytes of text for each range of a level.
SLICE_TEXTS = 2048
RANGE_BYTES = 8 << 20
#: The number of the end of a text; it is also what comes before a text.
END = U64(0xFFFFFFFFFFFFFFFF)
#: Bits of an n-gram's number, and how many of them tell its last word, by length.
NUMBER_BITS = 56
WORD_BITS = {1: 56, 2: 26, 3: 20}
#: Bytes of each number that are kept as they are; the rest is counted in unary.
LOW_BYTES = 5
_STEP = U64(0xD1342543DE82EF95)

COUNTS = ("n", "total", "kinds")
REPLIES = "slice long, length long, range long, size long, n binary, total binary, kinds binary, tokens long, words long"


# ------------------------------------------------------------ sorted numbers

def pack(numbers: np.ndarray, start: int) -> bytes:
    """Sorted ``numbers`` from ``start`` on: low bytes, then a bit for each
    number, after as many zeros as its high part has grown."""
    numbers = numbers - U64(start)
    high = (numbers >> U64(8 * LOW_BYTES)).astype(np.int64)
    bits = np.zeros(len(numbers) + int(high[-1]) + 1 if len(high) else 0, np.uint8)
    bits[high + np.arange(len(numbers))] = 1
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :LOW_BYTES].tobytes() + np.packbits(bits).tobytes()


def unpack(data: bytes, size: int, start: int) -> np.ndarray:
    """The ``size`` numbers that :func:`pack` wrote."""
    raw = np.frombuffer(data, np.uint8)
    low = np.zeros((size, 8), np.uint8)
    low[:, :LOW_BYTES] = raw[:size * LOW_BYTES].reshape(size, LOW_BYTES)
    high = np.flatnonzero(np.unpackbits(raw[size * LOW_BYTES:]))[:size] - np.arange(size)
    return low.reshape(-1).view("<u8") + (high.astype(U64) << U64(8 * LOW_BYTES)) + U64(start)


def narrow(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, compressed."""
    return zlib.compress(values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes(), 1)


def widen(data: bytes, size: int) -> np.ndarray:
    data = zlib.decompress(data)
    return np.frombuffer(data, f"<u{len(data) // size}" if size else "u1").astype(np.int64)


def range_starts(ranges: int) -> list[int]:
    return [(k << NUMBER_BITS) // ranges for k in range(ranges)]


# ------------------------------------------------------------------- n-grams

def _grams(texts: pa.Array) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """The number of the n-gram that ends at each token, by length; which tokens
    come first in their text and so have no third word; and each text's tokens."""
    hashes, offsets = words(texts)
    word = np.insert(hashes >> U64(1), offsets[1:], END)
    last = np.roll(word, 1)  # every text follows an end
    first = np.zeros(len(word), bool)
    first[offsets[:-1] + np.arange(len(texts))] = True
    context = {2: mix(last), 3: mix(np.roll(last, 1) * _STEP + mix(last))}
    own = mix(word)
    grams = {1: own >> U64(64 - NUMBER_BITS)}
    for length, before in context.items():
        bits = WORD_BITS[length]
        grams[length] = (before >> U64(64 - NUMBER_BITS + bits) << U64(bits)) | (own >> U64(64 - bits))
    return grams, first, np.diff(offsets) + 1


def _asked(grams: dict[int, np.ndarray], first: np.ndarray, length: int) -> np.ndarray:
    return grams[length][~first] if length == 3 else grams[length]


def answer(numbers: np.ndarray, counts: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """For every one of ``numbers``: how often the n-gram was learnt, how often
    its context was, and how many different words followed that."""
    found, at = np.unique(numbers, return_inverse=True)
    n = np.bincount(at, counts, len(found)).astype(np.int64)
    context = found >> U64(WORD_BITS[length])
    group = np.cumsum(np.diff(context, prepend=context[:1]) != 0)
    total, kinds = np.bincount(group, n).astype(np.int64), np.bincount(group, n > 0).astype(np.int64)
    return {"n": n[at], "total": total[group][at], "kinds": kinds[group][at]}


def chance(found: dict[str, np.ndarray], shorter: np.ndarray) -> np.ndarray:
    """The chance of each n-gram's last word, given those of the shorter n-grams,
    which alone decide where the context was never learnt."""
    seen = np.maximum(found["total"], 1)
    own = (np.maximum(found["n"] - DISCOUNT, 0) + DISCOUNT * found["kinds"] * shorter) / seen
    return np.where(found["total"] > 0, own, shorter)


def score_texts(docs: DataFrame, learnt: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``n_tokens, n_known, train_tokens, base_score, score``.

    ``learnt`` says which rows the model learns from. ``score`` is the model's
    log10 probability of a text's words and one end token. ``base_score`` is
    that under smoothed word frequencies alone: log10((c + 0.5) / (N + 0.5 (V + 1)))
    for a token seen c times among N tokens, V of them different. All words
    never seen share the frequency of c = 0. NULL texts count as empty.
    """
    texts = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"),
                         F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.coalesce(learnt, F.lit(False)).alias("learnt"))
             .select(F.floor(F.col("row") / SLICE_TEXTS).cast("long").alias("slice"), "*"))
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    starts = range_starts(1 + size // RANGE_BYTES)

    def ask(batches):
        waiting = []
        for batch in batches:
            waiting.append(batch)
            keys = batch["slice"].to_numpy()
            if len(keys) and waiting[0]["slice"][0].as_py() != keys[-1]:  # all but the last slice are complete
                table = pa.Table.from_batches(waiting)
                whole = len(table) - int((keys == keys[-1]).sum())
                yield from questions(table[:whole])
                waiting = table[whole:].to_batches()
        if waiting:
            yield from questions(pa.Table.from_batches(waiting))

    def questions(table: pa.Table):
        keys = table["slice"].to_numpy()
        edges = np.flatnonzero(np.diff(keys, prepend=-1, append=-1)) if len(keys) else []
        for a, b in zip(edges, edges[1:]):
            part = table[a:b].combine_chunks()
            grams, first, sizes = _grams(part["text"].combine_chunks())
            known = np.repeat(part["learnt"].to_numpy(), sizes)
            rows = []
            for length in WORD_BITS:
                numbers, at = np.unique(_asked(grams, first, length), return_inverse=True)
                counts = np.bincount(at, known[~first] if length == 3 else known, len(numbers)).astype(np.int64)
                cuts = [*np.searchsorted(numbers, np.array(starts, U64)), len(numbers)]
                rows += [(keys[a], length, k, j - i, pack(numbers[i:j], starts[k]), narrow(counts[i:j]))
                         for k, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["slice", "length", "range", "size", "numbers", "counts"])

    def reply(asked: pa.Table) -> pa.Table:
        length, place = asked["length"][0].as_py(), asked["range"][0].as_py()
        sizes = asked["size"].to_pylist()
        numbers = np.concatenate([unpack(d, n, starts[place]) for d, n in zip(asked["numbers"].to_pylist(), sizes)])
        counts = np.concatenate([widen(d, n) for d, n in zip(asked["counts"].to_pylist(), sizes)])
        found = answer(numbers, counts, length)
        cuts = np.cumsum([0, *sizes])
        answers = {name: pa.array([narrow(values[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())
                   for name, values in found.items() if length > 1 or name == "n"}
        # All single words of a range share one context, which counts them.
        all_words = {name: [int(found[name][0])] + [0] * (len(sizes) - 1) if length == 1 else [0] * len(sizes) for name in ("total", "kinds")}
        none = pa.nulls(len(sizes), pa.binary())
        return pa.table([*(asked[c] for c in ("slice", "length", "range", "size")), *(answers.get(c, none) for c in COUNTS),
                         *map(pa.array, all_words.values())], [f.split()[0] for f in REPLIES.split(", ")])

    asked = texts.mapInArrow(ask, "slice long, length long, range long, size long, numbers binary, counts binary")
    replies = write_and_read(asked.groupBy("length", "range").applyInArrow(reply, REPLIES),
                             work_path(docs.sparkSession, f"ngram-counts-{uuid4().hex}"))
    sums = replies.where("length = 1").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).first()
    tokens, different = sums.tokens or 0, sums.words or 0

    def squeeze(batches):
        for batch in batches:
            small = [zlib.compress(text.as_buffer(), 1) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["slice"], batch["id"], pa.array(small, pa.binary())], ["slice", "id", "text"])

    def score(part: pa.Table, replies: pa.Table) -> pa.Table:
        grams, first, sizes = _grams(pa.array([zlib.decompress(text).decode() for text in part["text"].to_pylist()], pa.string()))
        replies = replies.sort_by([("length", "ascending"), ("range", "ascending")]).to_pylist()

        def found(length: int) -> dict[str, np.ndarray]:
            _, at = np.unique(_asked(grams, first, length), return_inverse=True)
            own = [r for r in replies if r["length"] == length]
            return {name: np.concatenate([np.zeros(0, np.int64), *(widen(r[name], r["size"]) for r in own)])[at]
                    for name in COUNTS if length > 1 or name == "n"}

        count = found(1)["n"]
        base = (count + 0.5) / (tokens + 0.5 * (different + 1))
        full = chance(found(2), base)
        full[~first] = chance(found(3), full[~first])
        owner = np.repeat(np.arange(len(part)), sizes)
        return pa.table({"id": part["id"], "n_tokens": sizes, "n_known": np.bincount(owner, count > 0).astype(np.int64),
                         "base_score": np.bincount(owner, np.log10(base)), "score": np.bincount(owner, np.log10(full))})

    moved = texts.select("slice", "id", "text").mapInArrow(squeeze, "slice long, id long, text binary")
    scored = moved.groupBy("slice").cogroup(replies.drop("tokens", "words").groupBy("slice")).applyInArrow(
        score, "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
