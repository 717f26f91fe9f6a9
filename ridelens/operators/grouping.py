"""Grouped counts, means and rates, sorting and top-k filters.

Grouping keys that are NULL are left out, as a label count does; each
operator filters on its own keys only. Every aggregation here is algebraic,
so Spark combines partial results on the map side before the shuffle and a
hot key costs one row per map task, not one task holding all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Frequency of each non-NULL value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def group_size(df: DataFrame, keys: str | Sequence[str], count_name: str = "rides") -> DataFrame:
    """Rows per observed combination of non-NULL keys; no zero rows."""
    k = _keys(keys)
    return df.where(not_null(*k)).groupBy(*k).agg(F.count(F.lit(1)).alias(count_name))


def group_mean(df: DataFrame, keys: str | Sequence[str], value: str, name: str) -> DataFrame:
    """Mean of non-NULL ``value`` per non-NULL key; a group with no value has a NULL mean."""
    k = _keys(keys)
    return df.where(not_null(*k)).groupBy(*k).agg(F.avg(value).alias(name))


def group_rate(df: DataFrame, keys: str | Sequence[str], flag: str, name: str) -> DataFrame:
    """Percentage of rows with ``flag`` = 1 per non-NULL key."""
    k = _keys(keys)
    return df.where(not_null(*k)).groupBy(*k).agg((F.avg(F.col(flag).cast("double")) * F.lit(100.0)).alias(name))


def group_rides_and_rate(df: DataFrame, keys: str | Sequence[str], flag: str = "cancelled_flag") -> DataFrame:
    """Rows and percentage of flagged rows per non-NULL key."""
    k = _keys(keys)
    return (
        df.where(not_null(*k))
        .groupBy(*k)
        .agg(F.count(F.lit(1)).alias("rides"), F.sum(F.col(flag)).alias("_flagged"))
        .withColumn("cancel_rate_pct", F.col("_flagged") * F.lit(100.0) / F.col("rides"))
        .drop("_flagged")
    )


def sort_by_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort by a measure descending with NULLs last, ties by key ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc())


def top_values(df: DataFrame, col: str, k: int, count_name: str = "rides") -> DataFrame:
    """The ``k`` most frequent non-NULL values, ties by value ascending (code-point order).

    Planned as a partial aggregate, a shuffle and ``TakeOrderedAndProject``:
    only ``k`` rows per partition travel to the final step.
    """
    return value_counts(df, col, count_name).orderBy(F.col(count_name).desc(), F.col(col).asc()).limit(k)


def keep_top_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows whose ``col`` is among its ``k`` most frequent values.

    The top list holds at most ``k`` rows, so it is broadcast into a semi join
    and the big side is never shuffled for the filter.
    """
    top = top_values(df, col, k).select(col)
    return df.join(F.broadcast(top), on=col, how="left_semi")
