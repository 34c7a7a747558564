"""Group the spelling variants of a corpus's words.

Two words are near if they differ by one inserted, deleted or replaced letter.
A bit-sliced index answers that for many words at once: for every position and
letter it has one bit per indexed word. Reading a query letter by letter, whole
machine words of bits tell which indexed words agree so far without error, and
which with one, where an insertion or deletion shifts the position to look at.

One edit leaves two of a word's three parts as they are. Words are therefore
only indexed together with those that share such two parts, so work grows with
the vocabulary and not with its square.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.common import q
from ..session import cut_lineage

#: How many times more frequent a word's usual form has to be.
USUAL = 10
#: Words indexed, and words looked up, at a time.
BLOCK = 1024
#: Letters held at a time, where words are very long.
BLOCK_LETTERS = 1 << 24
#: Different words that a task counts before it passes them on.
COUNTED = 1 << 19
PARTS = 3


def count_words(docs: DataFrame, shortest: int, text_column: str = "text") -> DataFrame:
    """``word, n``: runs of at least ``shortest`` Latin-1 letters, A-Z taken as a-z."""
    letters = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}+")

    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(letters.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(counts) >= COUNTED:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    texts = docs.select(q(text_column).alias("text")).where(F.col("text").isNotNull())
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


# -------------------------------------------------------------- near words

def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters as numbers, one row per word, padded with 0; and the words' lengths."""
    plain = np.array([word.encode("latin-1") for word in words.to_pylist()], "S")
    return plain.view(np.uint8).reshape(len(plain), -1), np.char.str_len(plain)


def _slice(indexed: np.ndarray, position: int, numbers: np.ndarray) -> np.ndarray:
    """For each of ``numbers``, the bits of the words with that letter at ``position``."""
    if not 0 <= position < indexed.shape[1]:
        return np.zeros((len(numbers), len(indexed) // 64), np.uint64)
    return np.packbits(indexed[:, position] == numbers[:, None], axis=1).view(np.uint64)


def near_pairs(asked: np.ndarray, asked_sizes: np.ndarray, indexed: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers ``(asked, indexed)`` of all words one edit apart."""
    padding = -len(indexed) % 64
    indexed = np.pad(indexed, ((0, padding), (0, 0)))
    sizes = np.pad(sizes, (0, padding), constant_values=-9)
    letters, letter = np.unique(asked, return_inverse=True)
    letter = letter.reshape(asked.shape)
    same = np.full((len(asked), len(indexed) // 64), ~np.uint64(0))  # no error so far
    replaced, longer, shorter, found = (np.zeros_like(same) for _ in range(4))
    before, here, after = (_slice(indexed, p, letters) for p in (-1, 0, 1))
    for at in range(asked_sizes.max(initial=0)):
        column = letter[:, at]
        match = here[column]
        replaced = (replaced & match) | (same & ~match)
        longer = (longer | same) & after[column]  # the indexed word has one letter more
        shorter = (shorter & before[column]) | same  # and here one letter less
        same = same & match
        before, here, after = here, after, _slice(indexed, at + 2, letters)
        done = np.flatnonzero(asked_sizes == at + 1)
        if len(done):
            of_size = [np.packbits(sizes == at + 1 + k).view(np.uint64) for k in (-1, 0, 1)]
            found[done] = ((shorter[done] & of_size[0]) | (replaced[done] & of_size[1])
                           | ((longer[done] | same[done]) & of_size[2]))
    rows, places = np.nonzero(found)
    bits = np.unpackbits(found[rows, places].view(np.uint8).reshape(-1, 8), axis=1)
    hit, bit = np.nonzero(bits)
    return rows[hit], places[hit] * 64 + bit


def _edges(size: np.ndarray, part: np.ndarray) -> np.ndarray:
    return size * part // PARTS


def _nearest(words: pa.Array, n: np.ndarray, size: np.ndarray, part: np.ndarray, key: np.ndarray):
    """Per word with near words of the same key: word, how many, and the most frequent one.

    Rows come ordered by key. A pair may share several keys. It counts under
    the part in which the two words first differ.
    """
    alone = np.ones(len(key) + 1, bool)
    alone[1:-1] = key[1:] != key[:-1]
    kept = np.flatnonzero(~(alone[:-1] & alone[1:]))
    words, n, size, part, key = words.take(pa.array(kept)), n[kept], size[kept], part[kept], key[kept]
    _, first, group = np.unique(key, return_index=True, return_inverse=True)
    order = np.argsort(first)
    starts, place = first[order], np.argsort(order)[group]
    ends = np.append(starts[1:], len(key))
    a = 0
    while a < len(key):
        letters, sizes = _letters(words[a:a + BLOCK])
        b = a + max(1, min(len(letters), BLOCK_LETTERS // letters.shape[1]))
        letters, sizes = letters[:b - a], sizes[:b - a]
        asked, near = [], []
        for c in range(starts[place[a]], ends[place[b - 1]], BLOCK):
            others, other_sizes = _letters(words[c:min(c + BLOCK, ends[place[b - 1]])])
            i, j = near_pairs(letters, sizes, others, other_sizes)
            width = min(letters.shape[1], others.shape[1])
            differ = letters[i, :width] != others[j, :width]
            common = np.where(differ.any(1), differ.argmax(1), width)
            s, p = size[a + i], part[a + i]
            right = ((s == size[c + j]) & (p == part[c + j]) & (s == np.minimum(sizes[i], other_sizes[j]))
                     & (common >= _edges(s, p)) & ((common < _edges(s, p + 1)) | (p == PARTS - 1)))
            asked.append(a + i[right])
            near.append(c + j[right])
        asked, near = np.concatenate(asked), np.concatenate(near)
        names = np.array(words.take(pa.array(near)).to_pylist(), object)
        best = np.array(sorted(range(len(near)), key=lambda k: (asked[k], -n[near[k]], names[k])), np.int64)
        found, at, count = np.unique(asked[best], return_index=True, return_counts=True)
        best = near[best[at]]
        yield pa.RecordBatch.from_arrays([words.take(pa.array(found)), pa.array(count), pa.array(-n[best]), words.take(pa.array(best))],
                                         ["word", "n_near", "rarity", "near"])
        a = b


def near_words(vocabulary: DataFrame, shortest: int) -> DataFrame:
    """``word, n_near, rarity, near``: parts of each word's near words in
    ``vocabulary`` (``word, n``): how many, and the most frequent with its -n.

    A word's parts lie in up to six rows. Words are only compared within groups
    that share all letters but those of one part.
    """
    word, length = F.col("word"), F.char_length("word")

    def keys(size: Column) -> Column:
        """One key per part left out, for pairs whose shorter word has ``size`` letters."""
        edge = [F.floor(size * k / PARTS).cast("int") for k in range(PARTS + 1)]
        return F.array(*(F.struct(size.alias("size"), F.lit(k).alias("part"), F.xxhash64(
            size, F.lit(k), F.substring(word, F.lit(1), edge[k]),
            F.substring(word, length - size + edge[k + 1] + 1, size - edge[k + 1])).alias("key")) for k in range(PARTS)))

    entries = vocabulary.select("word", "n", F.inline(F.concat(keys(length), F.when(length > shortest, keys(length - 1)).otherwise(F.array()))))

    def search(batches):
        waiting = []
        for batch in batches:
            waiting.append(batch)
            key = batch["key"].to_numpy()
            if len(key) and waiting[0]["key"][0].as_py() != key[-1]:  # all but the last group are complete
                rows = pa.Table.from_batches(waiting).combine_chunks()
                whole = len(rows) - int((key == key[-1]).sum())
                yield from nearest(rows[:whole])
                waiting = rows[whole:].combine_chunks().to_batches()
        if waiting:
            yield from nearest(pa.Table.from_batches(waiting).combine_chunks())

    def nearest(rows: pa.Table):
        if len(rows):
            words = rows["word"].combine_chunks()
            yield from _nearest(words, *(rows[name].to_numpy() for name in ("n", "size", "part", "key")))

    return (entries.repartition("key").sortWithinPartitions("size", "key")
            .mapInArrow(search, "word string, n_near long, rarity long, near string"))


# -------------------------------------------------------------- usual forms

def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, text_column: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``docs`` that has
    at least ``shortest`` letters and occurs at least ``least`` times.

    Words are runs of Latin-1 letters, with A-Z as a-z. ``n`` says how often one
    occurs, ``n_near`` how many others are one edit away. ``form`` is the most
    frequent of those (ties: the first in code-point order), with ``form_n``
    occurrences, if it is ten times as frequent as the word; else NULL. ``root``
    follows forms to the last. NULL texts have no words; repeated rows count
    each; an empty table gives no rows.
    """
    vocabulary = cut_lineage(count_words(docs, shortest, text_column).where(F.col("n") >= least))
    none = vocabulary.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<rarity:long,near:string>").alias("best"))
    found = near_words(vocabulary, shortest).select("word", F.lit(None).cast("long").alias("n"), "n_near", F.struct("rarity", "near").alias("best"))
    usual = F.col("best.rarity") <= -USUAL * F.col("n")
    words = cut_lineage(none.unionByName(found).groupBy("word")
                        .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
                        .select("word", "n", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                                F.when(usual, -F.col("best.rarity")).alias("form_n")))
    roots = last_forms(words.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` with each root replaced by its own, until none has one.

    Every step doubles how far a word has come. As forms are ten times as
    frequent each time, a few steps reach the end of any chain.
    """
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = cut_lineage(forms.join(onward, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if forms.where("moved").isEmpty():
            return forms.drop("moved")
        forms = forms.drop("moved")
