"""Null handling, flags and percentage expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Floating-point NaN becomes NULL, so counts and means treat it as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: Column | str, data_type: DataType) -> Column:
    """NULL, or NaN for floating-point columns."""
    col = _col(c)
    if isinstance(data_type, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def flag_not_equal(c: Column | str, value: object) -> Column:
    """1 when the value differs from ``value`` or is NULL, else 0 (null-safe inequality)."""
    return (~_col(c).eqNullSafe(F.lit(value))).cast("int")


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def rounded_percent(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` rounded half to even to two decimals (1 of 32 gives 3.12).

    The share is scaled by 100, rounded to the nearest integer with ties to
    even, and scaled back, which is how NumPy rounds to a number of decimals.
    """
    share = F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)
    return F.rint(share * F.lit(100.0)) / F.lit(100.0)


def ordered_category(c: Column | str, labels: Sequence[str]) -> Column:
    """1-based position of the value in ``labels``; NULL for values not listed."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in labels]), _col(c)), F.lit(0)).cast("int")
