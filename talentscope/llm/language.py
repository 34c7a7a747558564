"""Which language a text is in, by character models of each language.

Every language has a model of the next character given up to three before it,
smoothed by interpolated Kneser-Ney: what an n-gram lacks is made up by the
shorter one, whose counts are the number of different characters seen before
it. N-grams of all languages share one sorted array of codes per length, with
a column of log-probabilities per language, so one binary search per character
serves all languages. The language with the lowest cross-entropy per character
wins; a text is accepted if that is no higher than for nearly all texts known
to be in the language.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .columns import drawn
from .texthash import slices

ORDER = 4
#: About how many texts per language the models are counted on, drawn by hash.
FIT_TEXTS = 2_000
#: Share of a language's own texts whose cross-entropy is accepted.
ACCEPTED_SHARE = 0.995
#: A score grows with a text's length up to this many characters.
FULL_EVIDENCE = 50
UNKNOWN = "und"
WIDTH = np.uint64(16)


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@lru_cache(1)
def _free() -> np.ndarray:
    """16-bit numbers that no letter has as its code point, above the space."""
    return 33 + np.flatnonzero(~_letters()[33:1 << 16]).astype(np.uint32)


def far_letters(texts: pa.Array) -> np.ndarray:
    """Every lower-cased letter beyond U+FFFF in ``texts``."""
    chars = np.frombuffer("".join(texts.to_pylist()).lower().encode("utf-32-le"), np.uint32)
    return chars[(chars > 0xFFFF) & _letters()[chars]]


def codes(texts: pa.Array, far: np.ndarray = np.zeros(0, np.uint32)) -> tuple[np.ndarray, np.ndarray]:
    """A code of the last ``ORDER`` characters at each character, and the n+1
    offsets between texts.

    Letters are lower-cased; each run of anything else is one space. A code
    holds 16 bits per character, the latest one lowest. Letters beyond U+FFFF
    have a number each if they are in the sorted array ``far``; all others share one.
    """
    lowered = [t.lower() for t in texts.to_pylist()]
    chars = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in lowered])]).astype(np.int64)
    letter = _letters()[chars]
    if len(beyond := np.flatnonzero(letter & (chars > 0xFFFF))):
        numbers = np.full(len(beyond), _free()[-1])
        if len(far):
            at, known = _find(far, chars[beyond])
            numbers[known] = _free()[at[known]]
        chars = chars.copy()
        chars[beyond] = numbers
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first space after letters
    keep[offsets[:-1][offsets[:-1] < len(chars)]] = letter[offsets[:-1][offsets[:-1] < len(chars)]]
    chars = np.where(letter, chars, 32)[keep].astype(np.uint64)
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    place = np.arange(len(chars)) - np.repeat(offsets[:-1], np.diff(offsets))
    out = chars.copy()
    for back in range(1, ORDER):
        before = np.full(len(chars), 32, np.uint64)
        before[back:] = chars[:-back] if len(chars) > back else before[back:]
        before[place < back] = 32
        out |= before << (WIDTH * np.uint64(back))
    return out, offsets


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` values are in sorted ``table``, and whether they are."""
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


@dataclass(frozen=True)
class LanguageModel:
    """Per order: sorted n-grams with log-probabilities, and sorted contexts
    with log-weights of the next shorter n-gram; a column per language."""

    languages: list[str]
    grams: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))
    far: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))  # see codes()

    def log_chances(self, found: np.ndarray) -> np.ndarray:
        """Natural log-probability of each code's last character, by language."""
        out = np.zeros((len(found), len(self.languages)), np.float32)
        left = np.arange(len(found))
        for order in range(ORDER, 0, -1):
            now = found[left] & np.uint64((1 << 16 * order) - 1)
            at, known = _find(self.grams[order - 1], now)
            out[left[known]] += self.chances[order - 1][at[known]]
            left, now = left[~known], now[~known]
            if order == 1:
                out[left] += self.chances[0].min(axis=0)
            elif len(left):
                at, known = _find(self.contexts[order - 1], now >> WIDTH)
                out[left[known]] += self.weights[order - 1][at[known]]
        return out

    def cross_entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text: nats per character under each language, and its length."""
        found, offsets = codes(texts, self.far)
        sizes = np.diff(offsets)
        total = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(sizes)
        if len(full):
            total[full] = np.add.reduceat(self.log_chances(found), offsets[full], axis=0)
        return -total / np.maximum(sizes, 1)[:, None], sizes


def fit(languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """Models from each language's distinct codes and how often they occur."""
    grams, chances, contexts, weights = [], [], [], []
    tables = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):  # shorter n-grams count the characters seen before them
        mask = np.uint64((1 << 16 * order) - 1)
        tables[order] = [np.unique(g & mask, return_counts=True) for g, _ in tables[order + 1]]
    for order in range(1, ORDER + 1):
        union = np.unique(np.concatenate([g for g, _ in tables[order]]))
        heads, head = np.unique(union >> WIDTH, return_inverse=True)
        chance = np.empty((len(union), len(languages)))
        weight = np.zeros((len(heads), len(languages)))
        lower = (np.searchsorted(grams[-1], union & np.uint64((1 << 16 * (order - 1)) - 1)) if order > 1 else None)
        for k, (g, c) in enumerate(tables[order]):
            n = np.zeros(len(union))
            n[np.searchsorted(union, g)] = c
            once, twice = (c == 1).sum(), (c == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total = np.bincount(head, n, len(heads))
            kinds = np.bincount(head, n > 0, len(heads))
            share = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            below = np.exp(chances[-1][lower, k]) if order > 1 else 1 / (len(union) + 1)
            chance[:, k] = np.maximum(n - discount, 0) / np.maximum(total[head], 1) + share[head] * below
            weight[:, k] = np.log(share)
        grams.append(union)
        chances.append(np.log(chance).astype(np.float32))
        contexts.append(heads)
        weights.append(weight.astype(np.float32))
    return LanguageModel(languages, grams, chances, contexts, weights)


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
          fit_texts: int = FIT_TEXTS) -> LanguageModel | None:
    """Models of every language named in ``docs``; None if there is none.

    About ``fit_texts`` texts per language are used. One in four of them
    sets the limit of acceptance instead of being counted.
    """
    texts = (docs.select(F.col(id_column).alias("id"), F.col(language_column).cast("string").alias("language"), F.col(text_column).alias("text"))
             .where("id is not null and language is not null and text is not null"))
    shares = texts.groupBy("language").agg((fit_texts / F.count("*")).alias("share"))
    aside = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    sample = cut_lineage(texts.join(F.broadcast(shares), "language")  # one row per language
                         .where(drawn(F.col("id"), F.col("share"))).select("language", "text", aside.alias("aside")))

    def beyond(batches):
        for batch in batches:
            for a, b in slices(batch["text"]):
                found, n = np.unique(far_letters(batch["text"].slice(a, b - a)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["letter", "n"])

    seen = (sample.where(F.col("text").rlike(r"[\x{10000}-\x{10FFFF}]")).select("text").mapInArrow(beyond, "letter long, n long")
            .groupBy("letter").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "letter").limit(len(_free()) - 1).toArrow())
    far = np.sort(seen["letter"].to_numpy()).astype(np.uint32)

    def count(batches):
        for batch in batches:
            names, at = np.unique(np.array(batch["language"].to_pylist(), object).astype(str), return_inverse=True)
            for k, name in enumerate(names):
                part = batch["text"].filter(pa.array(at == k))
                for a, b in slices(part):
                    grams, n = np.unique(codes(part.slice(a, b - a), far)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([str(name)] * len(grams)), pa.array(grams.view(np.int64)), pa.array(n)],
                                                     ["language", "gram", "n"])

    table = (sample.where("not aside").mapInArrow(count, "language string, gram long, n long")
             .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(table["language"].unique().to_pylist()))
    if not languages:
        return None
    counts = []
    for name in languages:
        part = table.filter(pc.equal(table["language"], name))
        grams = part["gram"].to_numpy().view(np.uint64)
        order = np.argsort(grams)
        counts.append((grams[order], part["n"].to_numpy()[order]))
    model = replace(fit(languages, counts), far=far)

    @F.pandas_udf("double")
    def own_entropy(language: pd.Series, text: pd.Series) -> pd.Series:
        entropy, _ = model.cross_entropy(pa.array(text, pa.string()))
        return pd.Series(entropy[np.arange(len(text)), np.searchsorted(languages, language)])

    limits = dict(sample.where(F.col("aside") & F.col("language").isin(languages) & F.col("text").rlike(r"\p{L}"))
                  .select("language", own_entropy("language", "text").alias("entropy")).groupBy("language")
                  .agg(F.percentile_approx("entropy", ACCEPTED_SHARE)).collect())
    return replace(model, limits=np.array([limits.get(name, np.inf) for name in languages]))


def identify(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """``id, language, score, accepted`` for every row.

    ``language`` is ``und``, with score 0, for texts that are NULL or have no
    letter, and for all texts without a model.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def run(batches):
        for batch in batches:
            names, scores, accepted = [], [], []
            for a, b in slices(batch["text"]):
                texts = batch["text"].slice(a, b - a)
                if model is None:
                    names += [UNKNOWN] * len(texts)
                    scores += [0.0] * len(texts)
                    accepted += [False] * len(texts)
                    continue
                entropy, sizes = model.cross_entropy(texts)
                best = entropy.argmin(axis=1)
                evidence = np.minimum(sizes, FULL_EVIDENCE)[:, None]
                chance = 1 / np.exp((entropy.min(axis=1)[:, None] - entropy) * evidence).sum(axis=1)
                names += [model.languages[k] if n else UNKNOWN for k, n in zip(best, sizes)]
                scores += np.where(sizes > 0, chance, 0).tolist()
                accepted += ((sizes > 0) & (entropy.min(axis=1) <= model.limits[best])).tolist()
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                                             ["id", "language", "score", "accepted"])

    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, language string, score double, accepted boolean").withColumnRenamed("id", id_column)
