"""Approximate variants of ride analyses, for tables too large for exact distinct counts or quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.approx import approx_box_stats, approx_distinct_by, approx_quantiles, heavy_hitters

# Percentiles reported per vehicle type: column name and probability.
VALUE_PERCENTILES = {"p01": 0.01, "p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def approx_distinct_customers_daily(rides: DataFrame) -> DataFrame:
    """Estimated distinct customers per booking date (within a few percent)."""
    return approx_distinct_by(rides, "ride_date", "customer_id", "customers").orderBy("ride_date")


def approx_value_quantiles_by_vehicle(rides: DataFrame) -> DataFrame:
    """Approximate booking-value percentiles per vehicle type in one bounded-memory pass."""
    return approx_quantiles(rides, "vehicle_type", "booking_value", VALUE_PERCENTILES).orderBy("vehicle_type")


def approx_value_box_by_vehicle(rides: DataFrame) -> DataFrame:
    """Box-plot statistics of booking value per vehicle type from approximate quartiles."""
    return approx_box_stats(rides, "vehicle_type", "booking_value").orderBy("vehicle_type")


def approx_top_pickups(raw: DataFrame, support: float = 0.01) -> DataFrame:
    """Pickup locations holding at least about ``support`` of the bookings, with their counts."""
    return heavy_hitters(raw, "pickup_location", support).orderBy("pickup_location")


# Percentiles of any period from daily summaries.

#: Size of a day's sketch; percentiles then miss their rank by well under 1 % of the rows.
SKETCH_SIZE = 1000
SHARES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def daily_value_summaries(rides: DataFrame) -> DataFrame:
    """One quantile sketch of booking value per vehicle type and ride date, with the number of values."""
    known = rides.where("vehicle_type is not null and ride_date is not null and booking_value is not null")
    return known.groupBy("vehicle_type", "ride_date").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("booking_value", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def merged_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Summaries combined per key, as if made from all their values at once."""
    return summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))


def percentiles(summaries: DataFrame) -> DataFrame:
    """The summaries with approximate percentiles, each one of the values, instead of the sketch."""
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in SHARES.items()]
    return summaries.select(*[c for c in summaries.columns if c != "sketch"], *found)


def value_quantiles_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Percentiles of booking value per vehicle type for the days from ``first`` to ``last``, from the daily summaries."""
    return percentiles(merged_summaries(summaries.where(F.col("ride_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))), "vehicle_type"))


def value_quantiles_by_months(summaries: DataFrame) -> DataFrame:
    """Percentiles of booking value per vehicle type for every run of calendar months, from the daily summaries."""
    monthly = merged_summaries(summaries.withColumn("month", F.trunc("ride_date", "month")), "vehicle_type", "month")
    # Each month's summary goes to every run of months that it lies in.
    months = summaries.agg(F.collect_set(F.trunc("ride_date", "month"))).scalar()
    covered = monthly.withColumn("months", months).withColumn("first_month", F.explode(F.filter("months", lambda m: m <= F.col("month"))))
    covered = covered.withColumn("last_month", F.explode(F.filter("months", lambda m: m >= F.col("month"))))
    return percentiles(merged_summaries(covered, "vehicle_type", "first_month", "last_month"))
