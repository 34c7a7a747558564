"""Credentials in text, judged by who else uses the same value.

Patterns propose spans. A value that different texts of several owners hold is
a widely used example (documentation, templates); a value that only one owner
uses, in few repositories, and that mixes character classes looks live. Copies
of a text, whoever holds them, count as one use. Known
credential formats are always reported; free-form tokens only if they look
live. The frequencies cover the whole corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Known formats, in the order in which spans at one place are listed:
#: (kind, pattern, group that holds the value, fewest characters of the value).
FORMATS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
#: Free-form tokens: long unbroken runs, tested further by :func:`_random_looking`.
FREE_FORM = ("token", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", 0, 20)
#: Places between two characters of different kind; a capital may begin a word.
KIND_CHANGES = "(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
#: A random value changes kind at least once in so many characters.
LEAST_CHANGES = 5


def _found(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Matches as an array of ``kind, gap, length, value``; ``gap`` is the
    number of characters since the end of the match before."""
    if group == 0:  # a greedy run that is too short holds no other match
        pattern = pattern.replace("[0-9a-f]+", f"[0-9a-f]{{{least},}}")
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    spans = F.transform(whole, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), F.length(F.get(gaps, i)).alias("gap"), F.length(m).alias("length"),
        (F.regexp_extract(m, pattern, group) if group else m).alias("value")))
    return F.when(text.rlike(pattern), spans)


def _random_looking(value: Column) -> Column:
    """Digits, capitals and small letters in turn throughout, as in generated
    credentials. In paths, dates and names, each stretch between signs is of one
    kind, so kinds hardly ever change from one character to the next."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    letters = F.length(F.regexp_replace(value, "[^A-Za-z]", ""))
    changes = F.length(F.regexp_replace(value, KIND_CHANGES, " ")) - F.length(value)
    return (digits >= 4) & (letters >= 4) & (changes * LEAST_CHANGES >= F.length(value))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 owner_column: str = "source", repository_column: str | None = None,
                 most_repositories: int = 3) -> DataFrame:
    """One row per reported span: ``row, id, kind, rank, start, stop, value_hash,
    owners, repositories, live`` and, for input rows without any, one row whose
    ``kind`` is NULL.

    ``start`` and ``stop`` count code points, end exclusive. ``row`` tells apart
    input rows that share an id. ``repository_column`` defaults to the id: each
    document is its own repository. A NULL owner counts as one more owner. A
    text that occurs several times counts for the first of its owners alone.
    Values leave this function only as hashes.
    """
    kinds = [*FORMATS, FREE_FORM]
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = F.flatten(F.filter(F.array(*(_found(text, k, *f[1:]) for k, f in enumerate(kinds))), F.isnotnull))
    rows = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
        F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_column or id_column).cast("string"), F.lit("")).alias("repository"),
        F.xxhash64(text).alias("copy_of"), found.alias("found")))

    before = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    least = reduce(lambda c, k: c.when(F.col("kind") == k, kinds[k][3]), range(len(kinds)), F.when(F.lit(False), 0))
    spans = (rows.select("row", "id", "owner", "repository", "copy_of", F.posexplode("found").alias("i", "m"))
             .select("row", "id", "owner", "repository", "copy_of", "i", "m.*")
             .withColumn("stop", F.sum(F.col("gap") + F.col("length")).over(before))
             .where(F.length("value") >= least)
             .withColumn("start", F.col("stop") - F.col("length"))
             .withColumn("random", _random_looking(F.col("value")))
             .withColumn("value_hash", F.sha2("value", 256))
             .drop("value", "gap", "length", "i"))
    # A free-form token that touches a span of a known format is that span again.
    earlier = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(1, Window.unboundedFollowing)
    known = F.col("kind") < len(FORMATS)
    spans = cut_lineage(
        spans.withColumn("reach", F.max(F.when(known, F.col("stop"))).over(earlier))
        .withColumn("next", F.min(F.when(known, F.col("start"))).over(later))
        .where(known | (F.col("random") & (F.coalesce("reach", F.lit(0)) <= F.col("start"))
                        & F.coalesce(F.col("next") >= F.col("stop"), F.lit(True))))
        .drop("reach", "next"))

    usage = (spans.groupBy("value_hash", "copy_of").agg(F.min(F.struct("owner", "repository")).alias("first")).select("value_hash", "first.*")
             .groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("one"))
             .groupBy("value_hash", "owner").agg(F.count("*").alias("in_owner"))
             .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("in_owner").alias("repositories")))
    live = (F.col("owners") == 1) & (F.col("repositories") <= most_repositories) & F.col("random")
    judged = (spans.join(usage, "value_hash").withColumn("live", live).where(known | F.col("live"))
              .select("row", F.col("kind").alias("rank"), "start", "stop", "value_hash", "owners",
                      "repositories", "live"))
    name = F.element_at(F.array(*(F.lit(k[0]) for k in kinds)), F.col("rank") + 1)
    return rows.select("row", "id").join(judged, "row", "left").withColumn("kind", F.when(F.col("rank").isNotNull(), name))


def secret_digest(docs: DataFrame, **options) -> DataFrame:
    """One row per document with counts, a checksum of the known-format spans
    and all spans as ``kind:start:stop`` by start, comma-joined."""
    spans = find_secrets(docs, **options)
    label = F.concat_ws(":", "kind", F.col("start").cast("string"), F.col("stop").cast("string"))
    entry = F.struct("start", "rank", label.alias("label"))

    def joined(condition: Column) -> Column:
        ordered = F.sort_array(F.collect_list(F.when(condition, entry)))
        return F.array_join(F.transform(ordered, lambda e: e["label"]), ",")

    known = F.col("rank") < len(FORMATS)
    counts = [F.count(F.when(F.col("rank") == k, 1)).alias(f"n_{f[0]}") for k, f in enumerate(FORMATS)]
    return (spans.groupBy("row", F.col("id").alias("doc_id"))
            .agg(*counts, F.sha2(joined(known), 256).alias("base_sha256"),
                 joined(F.col("rank").isNotNull()).alias("spans"),
                 F.count(F.when(F.col("live"), 1)).alias("n_live"),
                 F.count(F.when(F.col("owners") > 1, 1)).alias("n_shared"))
            .drop("row"))
