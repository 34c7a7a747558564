"""Judge URLs by rules and, where none fits, by how they are spelled.

URLs that rules accept or reject train two character models. Each is a
variable-order Markov model: the chance of a character after up to
``order - 1`` others, smoothed with the chance after one character fewer. A
URL's score is the difference of its log-likelihoods under the two models,
divided by its length. The threshold is the score at which the two kinds of
error balance on judged URLs kept out of training.

The log-ratio of a character is written as a sum over n-grams: each n-gram
holds only what it adds to the one that is a character shorter, and unseen
ones add nothing. Scoring is then one join and one sum.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: One judged URL in this many measures the threshold instead of training.
HOLD_OUT = 5
#: Scores are binned this finely to find the threshold.
BINS_PER_UNIT = 200
SCORE_LIMIT = 5.0


def url_host(url: Column) -> Column:
    """What follows ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    rest = F.when(url.contains("://"), F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), CAPITALS, CAPITALS.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    rest = F.when(url.contains("://"), F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def best_rule(rules: Iterable[tuple[str, str]]) -> Column:
    """The longest fitting rule as ``size, rule, verdict``; NULL if none fits.

    A rule is ``(verdict, host + path)``. It fits its host and all subdomains
    where the path starts with the rule's.
    """
    fits = []
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        inside = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits.append(F.when(inside & F.col("path").startswith(slash + path),
                           F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"),
                                    F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def _grams(urls: DataFrame, order: int, *keep: str) -> DataFrame:
    """``keep..., gram`` for every run of 1 to ``order`` characters."""
    text = F.concat(F.lit("\x02"), F.col("host"), F.col("path"), F.lit("\x03"))
    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(order)), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("_text") - n + 1, F.lit(1))), lambda i: F.substring("_text", i, n))))
    return urls.withColumn("_text", text).select(*keep, F.explode(runs).alias("gram"))


def train(judged: DataFrame, order: int = 4, smoothing: float = 2.0) -> DataFrame:
    """``gram, gain``: what each n-gram adds to the accept-to-reject log-ratio.

    ``judged`` has ``host, path, accepted``. Without examples of both kinds
    every gain is 0.
    """
    counts = cut_lineage(
        _grams(judged, order, "accepted").groupBy("gram")
        .agg(F.sum(F.col("accepted").cast("long")).alias("n1"), F.sum((~F.col("accepted")).cast("long")).alias("n0"))
        .withColumn("size", F.length("gram")))
    whole = counts.where("size = 1").agg(F.sum("n1").alias("t1"), F.sum("n0").alias("t0"), F.count("*").alias("v")).first()
    both = bool(whole.t1) and bool(whole.t0)

    def chance(k: int, below: Column | float, total: Column | int) -> Column:
        return (F.col(f"n{k}") + smoothing * below) / (total + smoothing)

    even = 1.0 / max(whole.v, 1)
    level = counts.where("size = 1").select("gram", *(chance(k, even, F.lit((whole.t0, whole.t1)[k] or 0)).alias(f"p{k}") for k in (0, 1)))
    level = level.withColumn("gain", F.log(F.col("p1") / F.col("p0")))
    levels = [level]
    for size in range(2, order + 1):
        here = counts.where(F.col("size") == size)
        context = F.substring("gram", 1, size - 1)
        totals = here.groupBy(context.alias("context")).agg(F.sum("n1").alias("t1"), F.sum("n0").alias("t0"))
        below = level.select(F.col("gram").alias("shorter"), F.col("p0").alias("q0"), F.col("p1").alias("q1"))
        level = cut_lineage(
            here.withColumn("context", context).withColumn("shorter", F.substring("gram", 2, size - 1))
            .join(totals, "context").join(below, "shorter")
            .select("gram", *(chance(k, F.col(f"q{k}"), F.col(f"t{k}")).alias(f"p{k}") for k in (0, 1)), "q0", "q1")
            .withColumn("gain", F.log(F.col("p1") / F.col("p0")) - F.log(F.col("q1") / F.col("q0"))))
        levels.append(level)
    out = levels[0].select("gram", "gain")
    for level in levels[1:]:
        out = out.union(level.select("gram", "gain"))
    return out if both else out.withColumn("gain", F.lit(0.0))


def threshold(scored: DataFrame) -> float:
    """The score at which wrong accepts and wrong rejects are equally likely.

    ``scored`` has ``score, accepted``. Only a histogram of bounded size
    reaches the driver. 0 if either kind is missing.
    """
    place = F.round(F.greatest(F.least("score", F.lit(SCORE_LIMIT)), F.lit(-SCORE_LIMIT)) * BINS_PER_UNIT)
    bins = sorted((r.b, r.n1, r.n0) for r in scored.groupBy(place.cast("int").alias("b")).agg(
        F.sum(F.col("accepted").cast("long")).alias("n1"), F.sum((~F.col("accepted")).cast("long")).alias("n0")).collect())
    accepted, rejected = sum(b[1] for b in bins), sum(b[2] for b in bins)
    if not accepted or not rejected:
        return 0.0
    best, lost, kept = (float("inf"), 0.0), 0, rejected
    for i, (place_, n1, n0) in enumerate(bins):
        gap = abs(lost / accepted - kept / rejected)
        low = bins[i - 1][0] if i else place_
        best = min(best, (gap, (low + place_) / 2 / BINS_PER_UNIT))
        lost, kept = lost + n1, kept - n0
    return best[1]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], id_column: str = "page_id",
               url_column: str = "url", order: int = 4) -> DataFrame:
    """One row per input row: id, ``host, path, rule, verdict, score``.

    ``verdict`` is ``allow`` or ``block``: the longest fitting rule's, else the
    models'. NULL and malformed URLs have empty parts and score 0. ``score`` is
    NULL where a rule decided and the URL trained the models.
    """
    url = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"))
    parts = cut_lineage(url.select("row", "id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
                        .withColumn("best", best_rule(rules))
                        .select("row", "id", "host", "path", "best.rule", F.col("best.verdict").alias("ruled"))
                        .withColumn("accepted", F.col("ruled") == "allow")
                        .withColumn("kept_out", F.col("ruled").isNotNull()
                                    & (F.pmod(F.crc32(F.concat("host", "path")), F.lit(HOLD_OUT)) == 0)))
    gains = cut_lineage(train(parts.where(F.col("ruled").isNotNull() & ~F.col("kept_out")), order))
    asked = parts.where(F.col("ruled").isNull() | F.col("kept_out"))
    scores = cut_lineage(
        _grams(asked, order, "row").join(gains, "gram").groupBy("row").agg(F.sum("gain").alias("total"))
        .join(asked, "row", "right")
        .select("row", "accepted", "kept_out",
                F.coalesce(F.col("total") / (F.length("host") + F.length("path") + 2), F.lit(0.0)).alias("score")))
    limit = threshold(scores.where("kept_out"))
    return (parts.join(scores.select("row", "score"), "row", "left")
            .select(F.col("id").alias(id_column), "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("score") >= limit, "allow").otherwise("block")).alias("verdict"),
                    "score"))
