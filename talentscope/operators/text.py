"""Industry vocabulary and summary keywords.

Industry words: strip to letters, split, drop stop words, count, keep the
frequent ones. Summary keywords: a different tokenizer (lower-case, delete
four punctuation marks, split on Unicode whitespace), then the k most
frequent distinct words of each text, computed per row without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import KEYWORDS_PER_TEXT, VOCABULARY_MIN_COUNT
from ..functions import text as T
from .common import q
from .ranking import sequence_rank

# Largest stop-word list taken into expressions as a literal set.
MAX_STOPWORDS = 100_000


class TooManyStopWordsError(ValueError):
    """The stop-word table is larger than a literal word set may be."""


def stopword_list(stop_words: DataFrame, column: str = "word",
                  limit: int = MAX_STOPWORDS) -> list[str]:
    """The distinct words of a stop-word table, with a checked size bound.

    Stop words are a fixed dictionary of function words; the bound protects
    against a wrong table being passed in.
    """
    words = [r[0] for r in stop_words.select(column).where(F.col(column).isNotNull())
             .distinct().limit(limit + 1).collect()]
    if len(words) > limit:
        raise TooManyStopWordsError(f"stop-word table has more than {limit} words")
    return sorted(words)


def letters_only(df: DataFrame, column: str = "industry",
                 output: str = "industry_clean") -> DataFrame:
    """``output``: ASCII letters and whitespace of ``column``, lower-cased."""
    return df.withColumn(output, T.industry_clean(q(column)))


def tokenize(df: DataFrame, column: str = "industry_clean", output: str = "tokens") -> DataFrame:
    """``output``: words split at ASCII whitespace runs; no empty strings."""
    return df.withColumn(output, T.split_words(q(column)))


def remove_stopwords(df: DataFrame, column: str = "tokens", output: str = "words",
                     stopwords=(), extra=()) -> DataFrame:
    """``output``: ``column`` without stop words (``stopwords`` plus
    ``extra``), order and repeats kept; NULL gives an empty array."""
    kept = T.without_words(q(column), [*stopwords, *extra])
    return df.withColumn(output, F.coalesce(kept, F.array().cast("array<string>")))


def industry_words(df: DataFrame, column: str = "industry", stopwords=(),
                   output: str = "words") -> DataFrame:
    """The industry words of every row: letters only, split, no stop words."""
    words = T.without_words(T.split_words(T.industry_clean(q(column))), stopwords)
    return df.withColumn(output, F.coalesce(words, F.array().cast("array<string>")))


def word_counts(df: DataFrame, words: str = "words") -> DataFrame:
    """``word, occurrences`` over all arrays, repeats in one cell included.

    The explode feeds a partial (map-side) count, so only one row per word
    and partition is shuffled.
    """
    return (df.select(F.explode(q(words)).alias("word"))
            .where(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def frequent_words(counts: DataFrame, min_count: int = VOCABULARY_MIN_COUNT) -> DataFrame:
    """The vocabulary: words seen at least ``min_count`` times, ranked 1, 2, ...
    by occurrences descending, then word ascending (each rank unique)."""
    vocab = counts.where(F.col("occurrences") >= min_count)
    return sequence_rank(vocab, [F.desc("occurrences"), F.asc("word")]).select(
        "word", "occurrences", "rank")


def learn_vocabulary(df: DataFrame, column: str = "industry", stopwords=(),
                     min_count: int = VOCABULARY_MIN_COUNT, ranked: bool = True) -> DataFrame:
    """Frequent industry words of ``df`` with their occurrences; ranked
    unless ``ranked`` is false (matching needs only the order)."""
    words = industry_words(df.select(q(column)), column, stopwords)
    counts = word_counts(words)
    if not ranked:
        return counts.where(F.col("occurrences") >= min_count)
    return frequent_words(counts, min_count)


def keyword_tokens(df: DataFrame, columns, stopwords=()) -> DataFrame:
    """For each ``(text_column, output)``: the text's keyword tokens."""
    return df.withColumns({out: T.keyword_words(q(c), stopwords) for c, out in columns})


def top_keywords(df: DataFrame, columns, k: int = KEYWORDS_PER_TEXT) -> DataFrame:
    """For each ``(token_column, output)``: the k most frequent distinct tokens."""
    return df.withColumns({out: T.top_frequent(q(c), k) for c, out in columns})


def keyword_digest(df: DataFrame, columns, stopwords=(), k: int = KEYWORDS_PER_TEXT,
                   sep: str = ",") -> DataFrame:
    """For each ``(text_column, output)``: the top-k keywords joined by ``sep``;
    no keywords give ''."""
    return df.withColumns({
        out: F.concat_ws(sep, T.top_frequent(T.keyword_words(q(c), stopwords), k))
        for c, out in columns
    })
