"""A text-quality classifier learnt from trusted good texts and raw ones.

Trusted positives are few; everything else is unlabelled and mixes good and
bad. With the share of good texts (the class prior) known, the risk of calling
an unlabelled text bad can be corrected for the good ones among them. That
corrected risk is kept from turning negative, which would mean overfitting,
and a linear model is fitted to it. With squared loss, the risk over unlabelled
texts depends only on how their features vary together. So one pass over all
documents sums that up, and fitting takes no sample of them.

Features describe how a text is written, not what it says: frequencies of
bytes and of neighbouring character kinds, and how often words repeat. They
cover the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import drawn
from .texthash import distinct, flat, slices, words

#: About how many labelled texts are used for fitting, drawn by hash.
FIT_ROWS = 10_000
#: Score from which a text counts as good.
GOOD = 0.7


def _kinds() -> np.ndarray:
    """A small number for each byte: letter cases, digits, spaces and kinds of marks."""
    kinds = np.full(256, 11, np.int64)
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".?", ",;:'\"-()", "!", "|", "#$%&*@+=~^_<>/\\{}[]`"]
    for k, group in enumerate(groups):
        kinds[[ord(c) for c in group]] = k
    kinds[128:] = 10
    return kinds


KINDS = 12
FEATURES = 256 + KINDS * KINDS + 5


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` numbers per text; zeros for an empty one."""
    return np.concatenate([np.zeros((0, FEATURES), np.float32),
                           *(_features(texts.slice(a, b - a)) for a, b in slices(texts))])


def _features(texts: pa.Array) -> np.ndarray:
    data, offsets = flat(texts)
    n, kinds = len(texts), _kinds()
    out = np.zeros((n, FEATURES), np.float32)
    for i in np.flatnonzero(np.diff(offsets)):
        part = data[offsets[i]:offsets[i + 1]]
        kind = kinds[part]
        out[i, :256] = np.sqrt(np.bincount(part, minlength=256) / len(part))
        if len(part) > 1:
            pairs = np.bincount(kind[:-1] * KINDS + kind[1:], minlength=KINDS * KINDS)
            out[i, 256:-5] = np.sqrt(pairs / (len(part) - 1))
    hashes, places = words(texts)
    again = np.zeros(len(hashes) + 1)  # 1 where a word repeats the one before it
    again[1:-1] = hashes[1:] == hashes[:-1]
    again[places[:-1]] = 0
    _, counts, bounds = distinct(hashes, places)
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    if len(full):
        total = np.add.reduceat(counts, bounds[full])
        out[full, -4] = sizes[full] / total
        out[full, -3] = np.maximum.reduceat(counts, bounds[full]) / total
        out[full, -2] = np.log1p(total) / 10
        out[full, -5] = np.sqrt(np.add.reduceat(again[:-1], places[full]) / total)
        out[full, -1] = np.log((np.diff(offsets)[full] + 1) / total) / 3
    return out


@dataclass(frozen=True)
class QualityModel:
    """A fitted logistic model over :func:`features`."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.middle) / self.spread, -8, 8) @ self.weights + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance, from 0 to 1, that each text is good.

        Features are far larger than scores, so few texts have them at a time.
        """
        return np.concatenate([np.zeros(0), *(_sigmoid(self.log_odds(_features(texts.slice(a, b - a))))
                                              for a, b in slices(texts))])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass(frozen=True)
class Moments:
    """What fitting needs to know of many texts: their number, and the sums of
    their features and of all products of two features."""

    n: int
    sums: np.ndarray
    products: np.ndarray

    @staticmethod
    def of(rows: np.ndarray) -> Moments:
        rows = rows.astype(np.float64)
        return Moments(len(rows), rows.sum(0), rows.T @ rows)


def fit(good: np.ndarray, mixed: Moments, prior: float, steps: int = 2000, penalty: float = 1e-3) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk with squared loss.

    ``good`` holds the features of trusted texts, ``mixed`` the moments of
    unlabelled ones. Without either, every score is the prior.
    """
    prior = float(np.clip(prior, 0.01, 0.99))
    if not len(good) or not mixed.n:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), float(np.log(prior / (1 - prior))), prior)
    middle = mixed.sums / mixed.n
    together = mixed.products / mixed.n - np.outer(middle, middle)
    spread = np.sqrt(np.maximum(np.diag(together), 0)) + 0.01
    # Mean products of the scaled features, the last of which is always 1.
    at_mixed, one = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
    at_mixed[:-1, :-1], at_mixed[-1, -1], one[-1] = together / np.outer(spread, spread), 1, 1
    scaled = np.column_stack([np.clip((good - middle) / spread, -8, 8), np.ones(len(good))])
    at_good, mean_good = scaled.T @ scaled / len(good), scaled.mean(0)
    line, first, second = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, steps + 1):
        of_mixed, of_good = at_mixed @ line, at_good @ line
        # Risk of calling bad texts good: over unlabelled texts, less the good ones' share of it.
        risk = (line @ of_mixed + 2 * line[-1] + 1) - prior * (line @ of_good + 2 * line @ mean_good + 1)
        slope = of_mixed + one - prior * (of_good + mean_good)
        if risk >= 0:
            slope = slope + prior * (of_good - mean_good)  # also the risk of calling good texts bad
        else:  # step back: a negative risk is overfitting
            slope = -slope
        slope[:-1] += penalty * line[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        line = line - 0.01 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(middle, spread, line[:-1], float(line[-1]), prior)


def calibrate(model: QualityModel, known: np.ndarray, marks: np.ndarray) -> QualityModel:
    """Rescale the model's log-odds so that scores match how often ``marks``,
    the labels of texts with features ``known``, are 1. Left as it is without
    marks of both kinds."""
    if len(set(marks.tolist())) < 2:
        return model
    z = model.log_odds(known)
    x = np.column_stack([z, np.ones(len(z))])
    line = np.zeros(2)
    for _ in range(50):  # Newton's method for two coefficients, with a weak pull to 0
        p = _sigmoid(x @ line)
        line = line - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - marks) + 0.1 * line)
    return replace(model, weights=model.weights * line[0], bias=float(model.bias * line[0] + line[1]))


def moments(docs: DataFrame, text_column: str = "text") -> Moments:
    """The moments of all texts of ``docs``.

    Each task sums up its own texts and hands on one row per feature, so what
    moves doesn't depend on the number of texts in a task.
    """
    def run(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 1))
        for batch in batches:
            for a, b in slices(batch["text"]):
                rows = _features(batch["text"].slice(a, b - a))
                rows = np.column_stack([rows, np.ones(len(rows), np.float32)]).astype(np.float64)
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(list(total), pa.list_(pa.float64()))], ["row", "products"])

    parts = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text")).mapInArrow(run, "row long, products array<double>")
    sums = parts.groupBy("row").agg(Summarizer.sum(array_to_vector("products")).alias("products")).orderBy("row").collect()
    if not sums:
        return Moments.of(np.zeros((0, FEATURES)))
    total = np.stack([r.products.toArray() for r in sums])
    return Moments(int(total[-1, -1]), total[-1, :-1], total[:-1, :-1])


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit on ``docs`` and the ``labels`` of some of them.

    About ``fit_rows`` labelled texts are used, drawn by the hash of their id,
    and all texts, with or without a label, as unlabelled ones. Label 1 marks
    the trusted ones. The class prior is estimated as the share of label 1
    among all ``labels``, and the scores are calibrated on the drawn labels. An
    id with several labels counts with the largest; other labels than 0 and 1
    and labels without an id are left out.
    """
    marks = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("mark"))
             .where("id is not null and mark in (0, 1)").groupBy("id").agg(F.max("mark").alias("mark")))
    labelled = marks.agg(F.avg("mark").alias("share"), F.count("*").alias("n")).first()
    share = labelled.share
    known = marks.where(drawn(F.col("id"), fit_rows / max(labelled.n, 1)))

    def run(batches):
        for batch in batches:
            rows = features(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["mark"], pa.array(list(rows), pa.list_(pa.float32()))], ["mark", "features"])

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = (texts.join(F.broadcast(known), "id").select("mark", "text")  # about fit_rows ids
             .mapInArrow(run, "mark int, features array<float>").toArrow())
    mark = found["mark"].to_numpy()
    rows = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    model = fit(rows[mark == 1], moments(docs, text_column), 0.5 if share is None else share)
    return calibrate(model, rows, mark)


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``id, score`` for every row of ``docs``; NULL texts count as empty."""

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.score(batch["text"]), pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"id {docs.schema[id_column].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)


def keep_good(docs: DataFrame, model: QualityModel, text_column: str = "text", least: float = GOOD) -> DataFrame:
    """The rows of ``docs`` whose score is ``least`` or more, unchanged."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.score(text), pa.float64())

    return docs.where(score(F.coalesce(F.col(text_column), F.lit(""))) >= least)
