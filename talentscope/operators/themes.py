"""Recurring themes of short texts: groups of words that keep company.

Word pairs are counted over all texts. Two words are linked if they share
clearly more texts than chance predicts, and a theme is a set of words that are
all linked with each other. A theme has to cover a minimum share of the texts, each
with several of its terms, so its terms reach a certain share on average. Rarer
words can't be terms. That bounds the number of terms by the mean text length
divided by that share, however many texts there are, and lets the driver put
the themes together.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SHARE = 0.01   # of all texts, for a theme
MIN_LIFT = 2.2     # texts shared by two terms, as a multiple of what chance predicts
MIN_TOGETHER = 3   # texts shared by two terms, for tables too small for a ratio
TERMS = 10         # words of a theme
TERMS_IN_TEXT = 3  # terms that a text of the theme holds
TERM_SHARE = MIN_SHARE * TERMS_IN_TEXT / TERMS  # of all texts, for a term


def linked_words(texts: DataFrame, words: str, total: int) -> DataFrame:
    """``a, b, excess`` for every two words that share more texts than chance
    predicts; ``excess`` is by how many. ``words`` holds distinct words."""
    counts = (texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
              .where(F.col("texts") >= TERM_SHARE * total).collect())
    if not counts:
        return texts.sparkSession.createDataFrame([], "a string, b string, excess double")
    common = F.array_sort(F.filter(words, lambda w: w.isin([r.word for r in counts])))
    pairs = (texts.select(common.alias("w"))
             .select("w", F.posexplode("w").alias("at", "a"))
             .select("a", F.explode(F.slice("w", F.col("at") + 2, F.size("w"))).alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("together")))
    known = texts.sparkSession.createDataFrame(counts, "word string, texts long")
    chance = F.col("texts_a") * F.col("texts_b") / F.lit(float(total))
    return (pairs.join(known.toDF("a", "texts_a"), "a").join(known.toDF("b", "texts_b"), "b")
            .where(F.col("together") >= F.greatest(MIN_LIFT * chance, F.lit(float(MIN_TOGETHER))))
            .select("a", "b", (F.col("together") - chance).alias("excess")))


def grow_themes(links, size: int = TERMS) -> list[list[str]]:
    """Disjoint sets of ``size`` words that are all linked with each other.

    ``links`` holds ``(a, b, excess)``. The strongest free pair starts a theme;
    the word with the strongest links to all of its terms joins next.
    """
    near = defaultdict(dict)
    for a, b, excess in links:
        near[a][b] = near[b][a] = excess
    themes, used = [], set()
    for a, b, _ in sorted(links, key=lambda link: (-link[2], link[0], link[1])):
        if a in used or b in used:
            continue
        terms = [a, b]
        joining = {w: near[a][w] + near[b][w] for w in near[a].keys() & near[b].keys() - used}
        while joining and len(terms) < size:
            best = min(joining, key=lambda w: (-joining[w], w))
            terms.append(best)
            joining = {w: s + near[best][w] for w, s in joining.items() if w in near[best]}
        if len(terms) == size:
            themes.append(terms)
            used.update(terms)
    return themes


def themes_of(words: str, themes: list[list[str]]) -> F.Column:
    """The numbers (from 1) of the themes that a text with ``words`` belongs to."""
    held = [F.when(F.size(F.array_intersect(words, F.array(*map(F.lit, terms)))) >= TERMS_IN_TEXT, number)
            for number, terms in enumerate(themes, 1)]
    return F.array_compact(F.array(*held)) if held else F.array().cast("array<int>")


def learn_themes(texts: DataFrame, words: str) -> tuple[DataFrame, list[list[str]]]:
    """``theme, terms, applications, share`` by number of texts, and the terms
    alone in the same order. ``texts`` has one row per text, each with words."""
    total = texts.count()
    grown = grow_themes([tuple(r) for r in linked_words(texts, words, total).collect()])
    sizes = dict(texts.select(F.explode(themes_of(words, grown)).alias("theme"))
                 .groupBy("theme").count().collect())
    kept = sorted(((sizes.get(n, 0), terms) for n, terms in enumerate(grown, 1)
                   if sizes.get(n, 0) >= MIN_SHARE * total), key=lambda t: (-t[0], t[1]))
    table = texts.sparkSession.createDataFrame(
        [(n, terms, size, size / total) for n, (size, terms) in enumerate(kept, 1)],
        "theme int, terms array<string>, applications long, share double")
    return table, [terms for _, terms in kept]
