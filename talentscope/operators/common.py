"""Small helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import KEY_COLUMN, LOAD_COLUMNS


def q(name: str) -> Column:
    """A column by its exact name, even with dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conds) -> Column:
    conds = list(conds)
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def any_of(conds) -> Column:
    conds = list(conds)
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def blank(df: DataFrame, keep=LOAD_COLUMNS) -> Column:
    """True for a row that is NULL in every column outside ``keep``."""
    return all_of(q(c).isNull() for c in df.columns if c not in keep)


def non_blank(df: DataFrame, keep=LOAD_COLUMNS) -> DataFrame:
    return df.where(~blank(df, keep))


def distinct_applications(df: DataFrame, columns=(), key: str = KEY_COLUMN,
                          keep=LOAD_COLUMNS) -> DataFrame:
    """One row per distinct ``key`` among non-blank rows, with ``columns``.

    Rows sharing a key are loaded copies of one row, so de-duplicating the
    projected rows gives one row per key. That is a hash aggregate on the
    projected columns with map-side partial de-duplication (``dropDuplicates``
    on the key alone would need a sort-based ``first`` over text columns).
    The blank test reads every column; the projection is applied before the
    shuffle, which then moves only the needed columns.
    """
    cols = [key] + [c for c in columns if c != key]
    return non_blank(df, keep).select(*cols).distinct()


def applications_with(df: DataFrame, columns, key: str = KEY_COLUMN) -> DataFrame:
    """One row per distinct ``key`` with ``columns``, for uses in which a row
    whose ``columns`` are all NULL contributes nothing.

    A blank row is NULL in every such column, so it drops out of those uses
    without the blank test, and the scan reads only ``key`` and ``columns``
    instead of every column.
    """
    cols = [key] + [c for c in columns if c != key]
    return df.select(*cols).distinct()


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
