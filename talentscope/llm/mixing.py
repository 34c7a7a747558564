"""Mix domains of text to target weights with a rate for every document.

A document need not belong to one domain: a naive Bayes classifier, learnt from
a labelled table on which telling words a text contains, gives it a share in
each. Every domain has telling words and a sample of its own, however small its
part of the table. Rates say how often each document is used. They are the least
squares fit, without negative rates and from a rate of one, that brings the
expected tokens per domain to the targets. It is found by projected gradient
steps; projecting the summed gradient keeps each rate a function of the
document's shares and one number per domain, so a step is one aggregation.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .columns import drawn, free_name

#: About how many labelled texts of each domain the classifier is learnt from, drawn by hash.
FIT_TEXTS = 2_000
#: Telling words of each domain.
TELLING_WORDS = 200
#: Without given targets, a domain's weight is its share of tokens to this power.
FLATTEN = 0.7
#: Documents whose shares agree to this many digits are summed for fitting.
DIGITS = 2
TOLERANCE = 1e-3
MOST_STEPS = 500
#: Letters of scripts written without spaces; each counts as a word.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF])"


class NotConvergedError(RuntimeError):
    """Token totals still moved after the allowed number of steps."""


@dataclass(frozen=True)
class DomainModel:
    """Telling words, and per domain the log of its part of all texts and what
    each word's presence adds."""

    domains: list[str]
    words: list[str]
    base: list[float]
    gain: list[list[float]]


def _text(docs: DataFrame, text_column: str) -> Column:
    return F.coalesce(docs[text_column], F.lit(""))


def _words(text: Column) -> Column:
    """The different words of a text."""
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
    return F.array_distinct(F.split(spaced, " "))


def learn_domains(labelled: DataFrame, domain_column: str, id_column: str = "doc_id", text_column: str = "text",
                  fit_texts: int = FIT_TEXTS) -> DomainModel:
    """A classifier of the domains in ``labelled``; rows without one are left out."""
    known = (labelled.select(F.col(id_column).alias("id"), F.col(domain_column).cast("string").alias("domain"), _text(labelled, text_column).alias("text"))
             .where("domain is not null"))
    sizes = {r.domain: r["count"] for r in known.groupBy("domain").count().collect()}
    domains, total = sorted(sizes), sum(sizes.values())
    if not domains:
        return DomainModel([], [], [], [])
    share = F.element_at(F.create_map(*(F.lit(x) for d in domains for x in (d, fit_texts / sizes[d]))), F.col("domain"))
    sample = cut_lineage(known.where(drawn(F.col("id"), share)).select("domain", "text"))
    drawn_texts = Counter({r.domain: r["count"] for r in sample.groupBy("domain").count().collect()})
    size = F.element_at(F.create_map(*(F.lit(x) for d in domains for x in (d, max(drawn_texts[d], 1)))), F.col("domain"))
    found = sample.select("domain", F.explode(_words(F.col("text"))).alias("word")).where("word != ''")
    counts = cut_lineage(found.groupBy("word", "domain").count().withColumn("part", F.col("count") / size))
    means = counts.groupBy("word").agg((F.sum("part") / len(domains)).alias("mean"))
    # A word tells of a domain by how common it is there, and how much more so than in all domains.
    telling = F.row_number().over(Window.partitionBy("domain").orderBy(F.desc(F.col("part") * F.log(F.col("part") / F.col("mean"))), "word"))
    chosen = counts.join(means, "word").withColumn("place", telling).where(F.col("place") <= TELLING_WORDS).select("word", "mean").distinct()
    held: dict[str, Counter] = defaultdict(Counter)
    mean = {}
    for r in counts.join(chosen, "word").collect():  # at most TELLING_WORDS words per domain
        held[r.word][r.domain] = r["count"]
        mean[r.word] = r["mean"]

    def chance(word: str, domain: str) -> float:
        return (held[word][domain] + 0.5 * min(mean[word], 1.0)) / (drawn_texts[domain] + 1)

    words = sorted(held)
    base = [math.log(sizes[d] / total) for d in domains]
    # Only words that are there count: a text without any says nothing about its domain.
    sums = [sum(chance(w, d) for w in words) for d in domains]
    gain = [[math.log(chance(w, d) / n) for w in words] for d, n in zip(domains, sums)]
    return DomainModel(domains, words, base, gain)


def domain_shares(docs: DataFrame, model: DomainModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, key, tokens, shares`` for every row of ``docs``: the text's hash, its
    size, and an array of its domain shares.

    A text's bytes and its end count as tokens. Unlike words, bytes measure
    all scripts alike, and they are what a byte-level tokenizer merges.
    """
    text = _text(docs, text_column)
    tokens = F.octet_length(text) + 1
    names = [f"gain{k}" for k in range(len(model.domains))]
    gains = docs.sparkSession.createDataFrame(pa.table(
        [pa.array(model.words, pa.string()), *(pa.array(g, pa.float64()) for g in model.gain)], ["word", *names]))
    held = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.xxhash64(text).alias("key"),
                       tokens.cast("long").alias("tokens"), _words(text).alias("words"))
    held = held.select("row", "id", "key", "tokens", F.explode("words").alias("word"))  # apart, so that no text is carried along per word
    scores = [(F.coalesce(F.sum(n), F.lit(0.0)) + b).alias(n) for n, b in zip(names, model.base)]
    scored = (held.join(F.broadcast(gains), "word", "left").groupBy("row", "id", "key", "tokens").agg(F.count("*").alias("n"), *scores)
              .withColumn("shares", F.array(*names).cast("array<double>")))
    top = F.array_max("shares")
    scored = scored.withColumn("shares", F.transform("shares", lambda s: F.exp(s - top)))
    total = F.aggregate("shares", F.lit(0.0), lambda a, s: a + s)
    return cut_lineage(scored.select("id", "key", "tokens", F.transform("shares", lambda s: s / total).alias("shares")))


def rate_of(shares: Column, pulls: list[float]) -> Column:
    """A document's rate from its domain shares and each domain's pull."""
    pulled = sum((F.get(shares, F.lit(k)) * p for k, p in enumerate(pulls)), F.lit(0.0))
    return F.greatest(F.lit(0.0), 1.0 - pulled)


def fit_rates(sized: DataFrame, domains: list[str], targets: dict[str, float] | None = None) -> list[float]:
    """Each domain's pull on the rates. ``sized`` has ``shares, tokens``.

    The targets are relative weights; a domain without one gets 0. Rates are
    scaled so that the least wanted domain keeps a rate of 1: mixing adds
    repeats rather than losing documents of domains that have a target.

    The fit ends when totals meet the targets, or come no closer because rates
    can't be negative. Until then it never returns; see :class:`NotConvergedError`.
    """
    # Similar documents are summed with their exact mean shares, so small shares count too.
    alike = F.transform("shares", lambda s: F.round(s, DIGITS))
    means = [(F.sum(F.col("tokens") * F.get("shares", F.lit(k))) / F.sum("tokens")).alias(f"s{k}") for k in range(len(domains))]
    cells = cut_lineage(sized.groupBy(alike.alias("alike")).agg(F.sum("tokens").alias("tokens"), *means).select(
        "tokens", F.array(*(f"s{k}" for k in range(len(domains)))).cast("array<double>").alias("shares")))

    def totals(pulls: list[float]) -> list[float]:
        weight = F.col("tokens") * rate_of(F.col("shares"), pulls)
        row = cells.agg(*(F.sum(weight * F.get("shares", F.lit(k))) for k in range(len(domains)))).first()
        return [x or 0.0 for x in row]

    pulls = [0.0] * len(domains)
    have = totals(pulls) if domains else []
    if not sum(have):
        return pulls
    want = [targets.get(d, 0.0) if targets else (h / sum(have)) ** FLATTEN for d, h in zip(domains, have)]
    scale = max((h / w for h, w in zip(have, want) if w > 0), default=0.0)
    now, before = have, None
    for _ in range(MOST_STEPS):
        miss = [(n - w * scale) / h if h else 0.0 for n, w, h in zip(now, want, have)]
        if max(map(abs, miss)) < TOLERANCE or before and max(abs(a - b) for a, b in zip(miss, before)) < TOLERANCE / 100:
            break
        pulls = [p + m for p, m in zip(pulls, miss)]
        now, before = totals(pulls), miss
    else:
        raise NotConvergedError(f"token totals not settled after {MOST_STEPS} steps")
    # Shares sum to 1, so dividing all rates by the least one is a change of the pulls.
    least = min(1 - p for p, w in zip(pulls, want) if w > 0)
    return [1 - (1 - p) / least for p in pulls] if least > 0 else pulls


def document_rates(docs: DataFrame, labelled: DataFrame, domain_column: str, targets: dict[str, float] | None = None,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``domain, share, tokens, rate``.

    ``domain`` is the likeliest one and ``share`` the document's part in it.
    ``tokens`` is the text's size in bytes and one for its end; a NULL text
    counts as empty. Of equally likely domains the first in order is named.
    Without labelled rows there are no domains and every rate is 1.
    """
    model = learn_domains(labelled, domain_column, id_column, text_column)
    sized = domain_shares(docs, model, id_column, text_column)
    pulls = fit_rates(sized, model.domains, targets)
    names = F.array(*map(F.lit, model.domains)).cast("array<string>")
    best = F.array_max("shares")
    return sized.select(F.col("id").alias(id_column), F.get(names, (F.array_position("shares", best) - 1).cast("int")).alias("domain"),
                        best.alias("share"), "tokens", rate_of(F.col("shares"), pulls).alias("rate"))


def mix(docs: DataFrame, labelled: DataFrame, domain_column: str, targets: dict[str, float] | None = None,
        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every row as often as its rate says, all columns unchanged.

    The whole part of a rate gives copies for sure; the rest is the chance of
    one more, decided by the hash of id and text.
    """
    model = learn_domains(labelled, domain_column, id_column, text_column)
    sized = domain_shares(docs, model, id_column, text_column)
    pulls = fit_rates(sized, model.domains, targets)
    key, rate, repeat = (free_name(docs, name) for name in ("key", "rate", "repeat"))
    rates = sized.groupBy(F.col("key").alias(key)).agg(F.first(rate_of(F.col("shares"), pulls)).alias(rate))  # equal texts have equal shares
    draw = F.pmod(F.xxhash64(id_column, text_column), F.lit(1_000_003)) / 1_000_003
    copies = F.floor(F.col(rate) + draw + 1e-6).cast("int")
    return (docs.withColumn(key, F.xxhash64(_text(docs, text_column))).join(rates, key)
            .withColumn(repeat, F.explode(F.array_repeat(F.lit(0), copies))).select(*docs.columns))
