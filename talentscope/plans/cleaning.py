"""The whole cleaning job as one lazy plan, and its runner.

Order matters and is kept: blank rows go before the early column drop; the
industry vocabulary is matched before the NULL fill (so the fill never feeds
it); the fill comes before normalisation, length caps, field rules and
keywords (so a NULL summary yields the keyword 'unknown').
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..config import CleaningConfig
from ..operators.classification import categorize, join_matches, match_vocabulary, vocabulary_matches
from ..operators.cleaning import drop_columns, drop_empty_rows, fill_missing
from ..operators.profiling import raw_profile
from ..operators.text import keyword_digest, learn_vocabulary
from ..operators.validation import (cap_length, normalize_text, validate_email,
                                    validate_size_range, validate_year)
from ..session import write_and_read
from ..sources.export import preview
from ..sources.tables import read_jdbc, require_columns, spread

log = logging.getLogger("talentscope")

DEFAULT = CleaningConfig()


def finish_cleaning(rows: DataFrame, stopwords, config: CleaningConfig = DEFAULT) -> DataFrame:
    """Fill, normalise, cap, validate, tag keywords and drop the last columns.

    ``rows`` already carries the matched industry column.
    """
    c = config
    rows = fill_missing(rows, c.missing_marker)
    rows = normalize_text(rows, c.normalized)
    rows = cap_length(rows, c.length_limits, c.missing_marker)
    rows = validate_email(rows, c.emails_column, c.email_output, c.email_missing_marker)
    rows = validate_size_range(rows, c.size_column, c.missing_marker)
    rows = validate_year(rows, c.year_column, c.missing_marker)
    rows = keyword_digest(rows, c.summary_columns, stopwords, c.keywords_per_text)
    return drop_columns(rows, c.final_drop)


def clean_applications(df: DataFrame, stopwords, vocabulary: DataFrame | None = None,
                       config: CleaningConfig = DEFAULT, matches: DataFrame | None = None) -> DataFrame:
    """The cleaned table, as a lazy plan (no job reads the rows while building it).

    ``matches`` is the written result of :func:`match_industries`. Without it,
    industries are matched with ``vocabulary``, or with one learnt from ``df``.
    """
    c = config
    rows = drop_columns(drop_empty_rows(df, c.load_columns), c.early_drop)
    if matches is not None:
        return finish_cleaning(join_matches(rows, c.industry_column, matches, c.matched_column), stopwords, c)
    # Blank rows have no industry, so the vocabulary and the distinct industry
    # texts come straight from the source's industry column: those scans
    # read one column instead of every column the blank test needs.
    if vocabulary is None:
        vocabulary = learn_vocabulary(df, c.industry_column, stopwords, c.vocabulary_min_count,
                                      ranked=False)
    rows = match_vocabulary(rows, vocabulary, c.industry_column, c.matched_column, texts_from=df)
    return finish_cleaning(rows, stopwords, c)


def match_industries(df: DataFrame, stopwords, out_path: str, config: CleaningConfig = DEFAULT,
                     wanted: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The industry vocabulary of ``df`` and the word that each distinct industry
    text matches (those of ``wanted`` only, if given), both written and read back."""
    c = config
    vocabulary = write_and_read(
        learn_vocabulary(df, c.industry_column, stopwords, c.vocabulary_min_count, ranked=False),
        f"{out_path}/vocabulary")
    texts = df if wanted is None else wanted
    return vocabulary, write_and_read(vocabulary_matches(texts, vocabulary, c.industry_column), f"{out_path}/matches")


def clean_with_groups(df: DataFrame, stopwords, groups: DataFrame,
                      config: CleaningConfig = DEFAULT) -> DataFrame:
    """The cleaning job with predefined industry groups in place of a learnt
    vocabulary: the matched column holds the category."""
    c = config
    rows = drop_columns(drop_empty_rows(df, c.load_columns), c.early_drop)
    rows = categorize(rows, groups, c.industry_column, c.matched_column, texts_from=df)
    return finish_cleaning(rows, stopwords, c)


@dataclass
class CleaningRun:
    null_counts: DataFrame
    audit: DataFrame
    vocabulary: DataFrame
    cleaned: DataFrame


def run_cleaning(df: DataFrame, stopwords, out_path: str, config: CleaningConfig = DEFAULT,
                 show_preview: bool = True) -> CleaningRun:
    """Run the job: profile the raw table (one pass), learn and store the
    vocabulary, write the cleaned table to ``out_path`` and log ten rows of
    it. Returns the profile, the audit and the written tables read back.

    Profiling and the vocabulary read narrow projections of the scan; only
    the keyword stage, which is CPU-heavy, is spread over all cores.
    """
    c = config
    nulls, audit = raw_profile(df, c.early_drop, c.load_columns)
    a = audit.first()
    log.info("null profile: %s", {r[0]: r[1] for r in nulls.collect()})
    log.info("loaded %d rows, %d columns; removed %d blank rows and %d columns",
             a["rows_before"], a["columns_before"], a["blank_rows"], a["columns_removed"])
    vocabulary, matches = match_industries(df, stopwords, out_path, c)
    cleaned = write_and_read(clean_applications(spread(df), stopwords, config=c, matches=matches),
                             f"{out_path}/applications")
    if show_preview:
        preview(cleaned, 10)
    return CleaningRun(nulls, audit, vocabulary, cleaned)


def clean_database_table(spark: SparkSession, url: str, table: str, properties: dict, key: str, stopwords,
                         out_path: str, config: CleaningConfig = DEFAULT) -> CleaningRun:
    """Run the job on a database table, read by many tasks along its numeric ``key``.

    The table is copied to ``out_path`` first, as the job reads it several times.
    """
    loaded = require_columns(read_jdbc(spark, url, table, properties, key), [key, *config.required_columns])
    return run_cleaning(write_and_read(loaded, f"{out_path}/loaded"), stopwords, out_path, config)
