"""Map the spellings of a label to the usual one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .graphs import follow_to_end

#: How many times more applications the usual spelling has than a misspelt one.
USUAL = 10


def one_letter_out(text: Column) -> Column:
    """Hashes of ``text`` and of what is left of it without any one letter.

    Texts one edit apart, or with two neighbouring letters swapped, share one.
    """
    cut = F.transform(F.sequence(F.lit(0), F.char_length(text)), lambda k: F.xxhash64(F.when(k == 0, text).otherwise(
        F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.char_length(text))))))
    return F.array_distinct(cut)


def one_slip(a: Column, b: Column) -> Column:
    """Whether ``a`` and ``b`` differ by one letter, or by two neighbours swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.char_length(a) - 1, F.lit(1))), lambda k: F.concat(
        F.substring(a, F.lit(1), k - 1), F.substring(a, k + 1, F.lit(1)), F.substring(a, k, F.lit(1)),
        F.substring(a, k + 2, F.char_length(a))) == b)
    return (F.levenshtein(a, b) == 1) | ((F.char_length(a) == F.char_length(b)) & swapped)


def usual_spellings(labels: DataFrame) -> DataFrame:
    """``field, label, applications, usual`` for ``labels`` (``field, label, applications``).

    Labels that are equal without white space and case form a group, named after
    its most frequent label. A group is a misspelling of one with ten times its
    applications if they are one slip apart or hold the same words in another
    order. Of several the largest counts, and misspellings of misspellings are
    followed to the end.
    """
    labels = cut_lineage(labels.withColumn("plain", F.lower(F.regexp_replace("label", r"\s+", ""))))
    words = F.array_sort(F.filter(F.split(F.lower("label"), r"\s+"), lambda w: w != ""))
    groups = cut_lineage(labels.groupBy("field", "plain").agg(
        F.sum("applications").alias("size"), F.min(F.struct((-F.col("applications")).alias("n"), "label"))["label"].alias("main"),
        F.collect_set(F.xxhash64(words)).alias("orders")))
    keyed = groups.select("field", "plain", "size", "main", F.explode(F.concat(
        F.transform(one_letter_out(F.col("plain")), lambda h: F.struct(F.lit("letters").alias("kind"), h.alias("hash"))),
        F.transform("orders", lambda h: F.struct(F.lit("words").alias("kind"), h.alias("hash"))))).alias("key"))
    rare, usual = keyed.alias("rare"), keyed.alias("usual")
    pairs = rare.join(usual, (F.col("rare.field") == F.col("usual.field")) & (F.col("rare.key") == F.col("usual.key"))
                      & (F.col("usual.size") >= USUAL * F.col("rare.size")))
    near = pairs.where((F.col("rare.key.kind") == "words") | one_slip(F.col("rare.plain"), F.col("usual.plain")))
    node = F.struct("field", "plain")
    links = (near.groupBy(F.col("rare.field").alias("field"), F.col("rare.plain").alias("plain"))
             .agg(F.min(F.struct((-F.col("usual.size")).alias("n"), F.col("usual.main").alias("main"), F.col("usual.plain").alias("plain"))).alias("to"))
             .select(node.alias("node"), F.struct("field", F.col("to.plain").alias("plain")).alias("next")))
    ends = follow_to_end(links).select(F.col("node.field").alias("field"), F.col("node.plain").alias("plain"), F.col("last.plain").alias("end"))
    reached = groups.join(ends, ["field", "plain"], "left").select("field", "plain", F.coalesce("end", "plain").alias("end"))
    names = groups.select("field", F.col("plain").alias("end"), F.col("main").alias("usual"))
    return (labels.join(reached.join(names, ["field", "end"]), ["field", "plain"])
            .select("field", "label", "applications", "usual"))
