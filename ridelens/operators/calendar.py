"""Daily series: a gap-free calendar and trailing-window statistics.

Trailing windows are computed without a global window: each day sends its
value to the later days whose window contains it (a fixed fan-out per day),
and a grouped aggregate combines them. Every step is a distributed
aggregate or join, so nothing is funnelled through a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gap_free_daily(counts: DataFrame, date: str, value: str) -> DataFrame:
    """Every calendar day from the first to the last ``date`` of ``counts``, ``value`` 0 where absent."""
    bounds = counts.agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
    days = bounds.where(F.col("_lo").isNotNull()).select(F.explode(F.sequence("_lo", "_hi")).alias(date))
    return (
        days.join(counts, on=date, how="left")
        .select(date, F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value))
    )


def trailing_window(daily: DataFrame, date: str, value: str, first_lag: int, last_lag: int) -> DataFrame:
    """For each day, the values of the days ``first_lag`` to ``last_lag`` days before it.

    Returns one row per day with ``_days`` (how many of those days lie in the
    series), ``_sum``, ``_mean`` and ``_std`` (sample standard deviation).
    """
    fan = daily.select(
        F.col(date).alias("_from"),
        F.col(value).alias("_v"),
        F.explode(F.sequence(F.lit(first_lag), F.lit(last_lag))).alias("_lag"),
    ).select(F.date_add("_from", "_lag").alias(date), "_v")
    stats = fan.groupBy(date).agg(
        F.count(F.lit(1)).alias("_days"),
        F.sum("_v").alias("_sum"),
        F.avg("_v").alias("_mean"),
        F.stddev_samp("_v").alias("_std"),
    )
    return daily.join(stats, on=date, how="inner")
