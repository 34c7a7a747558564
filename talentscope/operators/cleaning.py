"""Row and column pruning and the NULL fill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import EARLY_DROP_COLUMNS, LOAD_COLUMNS, MISSING_MARKER
from .common import all_of, non_blank, q, string_columns


def drop_empty_rows(df: DataFrame, keep=LOAD_COLUMNS, subset=None) -> DataFrame:
    """Remove rows that are NULL everywhere outside ``keep`` (or, with
    ``subset``, in every column of ``subset``); '' is a value, repeats stay.
    A ``subset`` lets the scan read only those columns."""
    if subset is not None:
        return df.where(~all_of(q(c).isNull() for c in subset))
    return non_blank(df, keep)


def drop_columns(df: DataFrame, names=EARLY_DROP_COLUMNS) -> DataFrame:
    """Remove the listed columns; names the table lacks are ignored."""
    drop = set(names)
    return df.select(*[q(c) for c in df.columns if c not in drop])


def fill_missing(df: DataFrame, value: str = MISSING_MARKER, subset=None) -> DataFrame:
    """Replace NULL in string columns (or in ``subset``) by ``value``.

    Non-string columns keep their NULLs; '' and whitespace stay.
    """
    targets = set(subset) if subset is not None else set(string_columns(df))
    return df.select(*[
        F.coalesce(q(c), F.lit(value)).alias(c) if c in targets else q(c)
        for c in df.columns
    ])


def empty_columns(df: DataFrame) -> list[str]:
    """Columns that are NULL in every row, from one aggregate row.

    The collected row holds one count per column, so it is bounded by the
    schema. With zero rows every column is empty.
    """
    if not df.columns:
        return []
    row = df.agg(*[F.count(q(c)).alias(f"n{i}") for i, c in enumerate(df.columns)]).first()
    return [c for i, c in enumerate(df.columns) if not row or row[f"n{i}"] == 0]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Remove columns that are NULL in every row ('' counts as a value)."""
    empty = set(empty_columns(df))
    return df.select(*[q(c) for c in df.columns if c not in empty])
