"""Labelling free text by the dictionary terms it contains.

A term matches when it is a substring of the lower-cased text. Each distinct
text is read once by an automaton over the terms, however long either is. The
best match per distinct text is then joined back to the rows. A match table
that was written and read back has a known size: Spark broadcasts it when
small, so that the rows stay where they are, and otherwise uses a shuffle join.

Workers hold a bounded number of terms. A larger dictionary is taken in slices
from the best term on, and only texts without a match go on to the next slice.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import q

#: Terms that one automaton holds.
TERMS_AT_ONCE = 100_000


@lru_cache(2)
def automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds ``terms`` in a text, each with its first place among them."""
    found = ahocorasick.Automaton()
    for place, term in reversed([*enumerate(terms)]):
        if term:
            found.add_word(term, place)
    found.make_automaton()
    return found


def first_terms(texts: DataFrame, terms: list[str], values: list[str]) -> DataFrame:
    """``text, match``: the value of the first of ``terms`` in each text, or NULL."""
    shared = texts.sparkSession.sparkContext.broadcast((tuple(terms), values))
    nothing = len(terms)
    always = terms.index("") if "" in terms else nothing  # the empty term is in every text

    def match(batches):
        names, found = shared.value
        search = automaton(names)
        for batch in batches:
            best = [min((place for _, place in search.iter(text)), default=nothing) if len(search) else nothing
                    for text in batch["text"].to_pylist()]
            matches = [found[min(place, always)] if min(place, always) < nothing else None for place in best]
            yield pa.RecordBatch.from_arrays([batch["text"], pa.array(matches, pa.string())], ["text", "match"])

    return texts.mapInArrow(match, "text string, match string")


def best_term_match(df: DataFrame, column: str, terms: DataFrame, term: Column,
                    preference: Column, output: str,
                    texts_from: DataFrame | None = None) -> DataFrame:
    """Add ``output``: the preferred matching term's payload, or NULL.

    ``terms`` holds one candidate per row; ``term`` is its lower-case match
    text and ``preference`` a struct whose smallest value wins and whose field
    ``value`` is returned. NULL or '' text, or no match, gives NULL.

    ``texts_from`` (default ``df``) is where the distinct texts are collected;
    passing the unfiltered source lets that scan read the one text column
    when ``df`` carries filters that need every column.
    """
    source = df if texts_from is None else texts_from
    return join_matches(df, column, term_matches(source, column, terms, term, preference), output)


def term_matches(df: DataFrame, column: str, terms: DataFrame, term: Column,
                 preference: Column) -> DataFrame:
    """``text, match`` for every distinct lower-cased ``column`` that holds a
    term; arguments as in :func:`best_term_match`."""
    dictionary = terms.select(term.alias("term"), preference.alias("preference")).where(F.col("term").isNotNull())
    texts = df.select(F.lower(q(column)).alias("text")).where(F.col("text") != "").distinct()
    matched = None
    while True:
        best = dictionary.orderBy("preference", "term").limit(TERMS_AT_ONCE).collect()
        found = first_terms(texts, [r.term for r in best], [r.preference["value"] for r in best])
        last = len(best) < TERMS_AT_ONCE
        if not last:  # texts are matched once, then parted by whether they were
            found = cut_lineage(found)
            texts = found.where(F.col("match").isNull()).select("text")
            dictionary = dictionary.where(F.struct("preference", "term") > F.struct(
                literal(best[-1].preference, dictionary), F.lit(best[-1].term)))
        found = found.where(F.col("match").isNotNull())
        matched = found if matched is None else matched.unionByName(found)
        if last:
            return matched


def literal(preference, dictionary: DataFrame) -> Column:
    """A preference as a constant of the same type as the column."""
    kinds = dictionary.schema["preference"].dataType
    return F.struct(*(F.lit(preference[f.name]).cast(f.dataType).alias(f.name) for f in kinds))


def join_matches(df: DataFrame, column: str, matches: DataFrame, output: str) -> DataFrame:
    """Add ``output``: the match of each row's lower-cased ``column``, or NULL."""
    best = matches.select(F.col("text").alias("__text"), F.col("match").alias("__match"))
    return (df.withColumn("__text", F.lower(q(column))).join(best, "__text", "left")
            .select(*[q(c) for c in df.columns], F.col("__match").alias(output)))


def vocabulary_matches(df: DataFrame, vocabulary: DataFrame, column: str = "industry") -> DataFrame:
    """``text, match``: the vocabulary word of every distinct industry text,
    chosen as in :func:`match_vocabulary`."""
    return term_matches(df, column, vocabulary, F.col("word"), _vocabulary_order(vocabulary))


def _vocabulary_order(vocabulary: DataFrame) -> Column:
    order = F.col("rank") if "rank" in vocabulary.columns else -F.col("occurrences")
    return F.struct(order.alias("rank"), F.col("word").alias("value"))


def match_vocabulary(df: DataFrame, vocabulary: DataFrame, column: str = "industry",
                     output: str = "matched_industry",
                     texts_from: DataFrame | None = None) -> DataFrame:
    """Label each row with the best-ranked vocabulary word that occurs in the
    lower-cased ``column``. An empty vocabulary labels every row NULL.

    ``vocabulary`` has ``word`` and either ``rank`` (smallest wins) or
    ``occurrences`` (most frequent wins, ties to the first word), which is
    the same order without numbering the vocabulary first.
    """
    return best_term_match(df, column, vocabulary, F.col("word"), _vocabulary_order(vocabulary),
                           output, texts_from)


def categorize(df: DataFrame, groups: DataFrame, column: str = "industry",
               output: str = "category", texts_from: DataFrame | None = None) -> DataFrame:
    """Map ``column`` to a category of ``groups`` (``keyword, category,
    priority``): among keywords occurring in the lower-cased text the smallest
    priority wins, then the first keyword, then the first category."""
    return best_term_match(
        df, column, groups, F.lower(F.col("keyword")),
        F.struct(F.col("priority").alias("priority"), F.col("keyword").alias("keyword"),
                 F.col("category").alias("value")),
        output, texts_from)
