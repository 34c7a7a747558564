"""Find the texts that fit a query best, by how rare and how frequent its words are."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .ranking import top_k_per_group

#: How soon repeats of a word stop counting, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def best_matches(texts: DataFrame, queries: dict[int, list[str]], k: int, key: str, words: str = "words",
                 query: str = "query") -> DataFrame:
    """``query, key, rank, score`` of the ``k`` best texts for each of ``queries``
    (BM25), which are lists of different words. Texts without any don't match.

    Only the queries' words of each text are kept, from one pass over the texts.
    Word frequencies and ranks come from that small table.
    """
    wanted = sorted({word for some in queries.values() for word in some})
    found = cut_lineage(texts.select(key, F.size(words).alias("length"), F.filter(words, lambda w: w.isin(wanted)).alias("found")))
    counts = found.agg(F.count("*").alias("texts"), F.avg("length").alias("mean"),
                       *(F.count_if(F.array_contains("found", word)).alias(f"n{k}") for k, word in enumerate(wanted))).first()
    rarity = {word: log(1 + (counts.texts - counts[f"n{k}"] + 0.5) / (counts[f"n{k}"] + 0.5)) for k, word in enumerate(wanted)}
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(counts["mean"] or 1.0))

    def score(some: list[str]):
        total = F.lit(0.0)
        for word in some:
            times = F.size(F.filter("found", lambda w: w == word))
            total = total + F.lit(rarity[word] * (SATURATION + 1)) * times / (times + damping)
        return F.round(total, 6)

    scores = found.where(F.size("found") > 0).select(key, F.inline(F.array(*(
        F.struct(F.lit(number).alias(query), score(some).alias("score")) for number, some in queries.items()))))
    best = top_k_per_group(scores.where("score > 0"), [query], [F.desc("score"), F.asc(key)], k, salt_by=key)
    return best.select(query, key, "rank", "score")
