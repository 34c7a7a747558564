"""Temporary column names and fixed samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def drawn(key: Column, share: Column | float) -> Column:
    """Whether a row is in a fixed sample of about ``share`` of all keys.

    Rows are chosen by the hash of ``key`` alone, so nothing is sorted or moved.
    """
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < F.lit(float(1 << 30)) * share
