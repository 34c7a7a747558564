"""Field normalisation, field rules, and splitting rows by the rules.

The rules replace a bad value by a marker and never remove a row; the
quarantine split is the row-removing variant for a validated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import (EMAIL_MISSING_MARKER, LENGTH_LIMITS, LOAD_COLUMNS, MISSING_MARKER,
                      NORMALIZED_COLUMNS)
from ..functions import validation as V
from ..functions.text import normalized_text
from .common import blank, q


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    """Replace or append columns in one projection, keeping column order."""
    out = [exprs[c].alias(c) if c in exprs else q(c) for c in df.columns]
    out += [e.alias(c) for c, e in exprs.items() if c not in df.columns]
    return df.select(*out)


def normalize_text(df: DataFrame, columns=NORMALIZED_COLUMNS,
                   collapse_spaces: bool = False) -> DataFrame:
    """Keep ASCII letters and whitespace, then title-case; NULL stays NULL.
    With ``collapse_spaces`` whitespace runs become one space, ends trimmed."""
    return _replace(df, {c: normalized_text(q(c), collapse_spaces)
                         for c in columns if c in df.columns})


def cap_length(df: DataFrame, limits=None, fallback: str = MISSING_MARKER) -> DataFrame:
    """Replace values longer than their limit by ``fallback``; never truncate."""
    limits = LENGTH_LIMITS if limits is None else limits
    return _replace(df, {c: V.capped(q(c), n, fallback) for c, n in limits.items()})


def validate_email(df: DataFrame, column: str = "emails", output: str = "email",
                   fallback: str = EMAIL_MISSING_MARKER) -> DataFrame:
    """Add ``output``: the value if the whole cell is one address, else
    ``fallback``. The source column stays."""
    return _replace(df, {output: V.valid_email(q(column), fallback)})


def validate_size_range(df: DataFrame, column: str = "company_size",
                        fallback: str = MISSING_MARKER) -> DataFrame:
    """Keep a number, range or open range; anything else becomes ``fallback``."""
    return _replace(df, {column: V.valid_size_range(q(column), fallback)})


def validate_year(df: DataFrame, column: str = "company_founded",
                  fallback: str = MISSING_MARKER) -> DataFrame:
    """Keep exactly four digits; anything else becomes ``fallback``."""
    return _replace(df, {column: V.valid_year(q(column), fallback)})


# The columns that hold an address, a headcount and a founding year.
RULE_COLUMNS = ("emails", "company_size", "company_founded")


def rule_failures(df: DataFrame, limits=None, columns=RULE_COLUMNS):
    """``(rule, failed)`` in reporting order for every field rule whose column
    ``df`` has. ``columns`` names the address, size and year column."""
    emails, size, year = columns
    limits = LENGTH_LIMITS if limits is None else limits
    rules = [
        ("email", emails, lambda c: ~V.email_ok(c)),
        ("company_size", size, lambda c: ~V.size_range_ok(c)),
        ("company_founded", year, lambda c: ~V.year_ok(c)),
    ]
    rules += [(f"{c}_length", c, (lambda n: lambda x: V.too_long_after_normalizing(x, n))(n))
              for c, n in limits.items()]
    return [(name, q(col).isNotNull() & test(q(col)))
            for name, col, test in rules if col in df.columns]


def failed_rules(df: DataFrame, keep=LOAD_COLUMNS, limits=None, columns=RULE_COLUMNS):
    """Column: names of the failed rules in order, ``['blank']`` for a blank
    row, an empty array for a passing row. NULL values never fail."""
    checks = [F.when(cond, F.lit(name)) for name, cond in rule_failures(df, limits, columns)]
    reasons = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    return F.when(blank(df, keep), F.array(F.lit("blank"))).otherwise(reasons)


def quarantine_split(df: DataFrame, key: str = "application_id", keep=LOAD_COLUMNS,
                     limits=None, columns=RULE_COLUMNS):
    """``(valid, quarantined)``: passing rows unchanged, and failing rows as
    ``key`` plus ``reasons``. Both come from one tagged projection."""
    tagged = df.withColumn("__reasons", failed_rules(df, keep, limits, columns))
    valid = tagged.where(F.size("__reasons") == 0).drop("__reasons")
    bad = tagged.where(F.size("__reasons") > 0).select(q(key), F.col("__reasons").alias("reasons"))
    return valid, bad


def drop_invalid_rows(df: DataFrame, key: str = "application_id", keep=LOAD_COLUMNS, limits=None, required=(),
                      columns=RULE_COLUMNS) -> DataFrame:
    """Only the rows that pass every rule, unchanged, as often as they occur.
    Rows missing a value in one of ``required`` go as well."""
    valid = quarantine_split(df, key, keep, limits, columns)[0]
    return valid.dropna(subset=list(required)) if required else valid
