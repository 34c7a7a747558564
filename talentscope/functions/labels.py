"""Report labels and bands, cleaned the way the cleaning job cleans them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MISSING_MARKER
from .text import normalized_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label(c, marker: str = MISSING_MARKER) -> Column:
    """NULL becomes the marker, then letters-only title case."""
    return normalized_text(F.coalesce(_col(c), F.lit(marker)))


def band_start(c, width: int, origin: int = 0) -> Column:
    """``origin + width * floor((x - origin) / width)``; NULL stays NULL.

    Integer arithmetic on longs, so large values keep their exact band.
    """
    x = _col(c).cast("long")
    return F.lit(origin).cast("long") + F.lit(width).cast("long") * F.floor(
        (x - F.lit(origin)) / F.lit(width)
    ).cast("long")


def in_range(c, low: int, high: int) -> Column:
    """``low <= x < high``; NULL gives false."""
    x = _col(c)
    return F.coalesce((x >= low) & (x < high), F.lit(False))
