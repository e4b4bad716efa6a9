"""Numeric scalars: NaN handling and half-to-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null, so that counts, means and fills treat it as missing."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def round_half_even(c, places: int) -> Column:
    """Round half to even at ``places`` decimals, the way NumPy rounds floats.

    ``rint(x * 10^k) / 10^k`` works on the binary value, which is what the
    scoring rules mean; Spark's ``round`` and ``bround`` round the decimal
    expansion and differ on values such as 1.005.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def percent_text(c, decimals: int = 2) -> Column:
    """A number as text with a fixed number of decimals and a '%' sign."""
    return F.format_string(f"%.{decimals}f%%", _col(c))
