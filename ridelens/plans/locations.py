"""Pickup and drop locations: cancellations, status mix, value, arrival time and routes.

Place names follow a power law, so "top" analyses first pick the busiest
places over the whole table (a bounded list, broadcast into a semi join) and
only then work on their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.crosstab import crosstab, share_within
from ridelens.operators.distribution import QUARTILES, quantiles
from ridelens.operators.flow import importance
from ridelens.operators.grouping import group_rides_and_rate, keep_top_values, not_null
from ridelens.plans.rides import RIDES_CTE_SQL
from ridelens.session import stored


def cancel_rate_by_pickup(rides: DataFrame) -> DataFrame:
    """Bookings and share not completed for every pickup location."""
    return group_rides_and_rate(rides, "pickup_location").orderBy("pickup_location")


def place_importance(rides: DataFrame) -> DataFrame:
    """Places by how much completed traffic keeps flowing into them along all routes.

    A vehicle that always takes the next ride from where it is, and now and then starts
    anywhere, spends this share of its time at each place.
    """
    moves = rides.where("cancelled_flag = 0 and pickup_location is not null and drop_location is not null")
    routes = stored(moves.groupBy(F.col("pickup_location").alias("start"), F.col("drop_location").alias("end")).agg(F.count("*").alias("weight")), "routes")
    both = routes.select(F.inline(F.array(
        F.struct(F.col("start").alias("place"), F.col("weight").alias("out"), F.lit(0).cast("bigint").alias("into")),
        F.struct(F.col("end").alias("place"), F.lit(0).cast("bigint").alias("out"), F.col("weight").alias("into")),
    )))
    counts = both.groupBy("place").agg(F.sum("out").alias("rides_out"), F.sum("into").alias("rides_in"))
    return counts.join(importance(routes).withColumnRenamed("node", "place"), "place")


def pickup_status_share(rides: DataFrame, k: int = 10) -> DataFrame:
    """Status mix of each of the k busiest pickup locations; each location sums to 100."""
    top = keep_top_values(rides, "pickup_location", k)
    dense = crosstab(top, "pickup_location", "booking_status")
    return share_within(dense, "pickup_location").select("pickup_location", "booking_status", "pct").orderBy(
        "pickup_location", "booking_status"
    )


def _top_pickup_summary(rides: DataFrame, measure: str, k: int) -> DataFrame:
    top = keep_top_values(rides, "pickup_location", k)
    return (
        quantiles(top, "pickup_location", measure, QUARTILES, with_mean=True)
        .select("pickup_location", "n", "mean", "q1", "median", "q3")
        .orderBy("pickup_location")
    )


def value_stats_by_pickup(rides: DataFrame, k: int = 10) -> DataFrame:
    """Booking value summary (n, mean, quartiles) for each of the k busiest pickup locations."""
    return _top_pickup_summary(rides, "booking_value", k)


def ctat_stats_by_pickup(rides: DataFrame, k: int = 10) -> DataFrame:
    """Average-arrival-time summary for each of the k busiest pickup locations."""
    return _top_pickup_summary(rides, "avg_ctat", k)


def peak_hour_by_pickup(rides: DataFrame) -> DataFrame:
    """For every pickup location, its busiest hour (ties to the smallest hour)."""
    per_hour = (
        rides.where(not_null("pickup_location", "hour"))
        .groupBy("pickup_location", "hour")
        .agg(F.count(F.lit(1)).alias("_rides"))
    )
    best = F.max(F.struct(F.col("_rides"), (-F.col("hour")).alias("_neg_hour")))
    return (
        per_hour.groupBy("pickup_location")
        .agg(best.alias("_best"), F.sum("_rides").alias("rides"))
        .select(
            "pickup_location",
            (-F.col("_best._neg_hour")).cast("int").alias("peak_hour"),
            F.col("_best._rides").alias("peak_rides"),
            "rides",
        )
        .orderBy("pickup_location")
    )


def route_top_pairs(rides: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent pickup-to-drop routes with mean value and distance."""
    return (
        rides.where(not_null("pickup_location", "drop_location"))
        .groupBy("pickup_location", "drop_location")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.avg("booking_value").alias("avg_value"),
            F.avg("ride_distance").alias("avg_distance"),
        )
        .orderBy(F.col("rides").desc(), "pickup_location", "drop_location")
        .limit(k)
    )


def pickup_drop_flows(rides: DataFrame) -> DataFrame:
    """Bookings, value and cancellation share of every route that occurs, to find the loss-making ones."""
    counts = (
        rides.where(not_null("pickup_location", "drop_location"))
        .groupBy("pickup_location", "drop_location")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count_if(F.col("cancelled_flag") == 0).alias("completed_rides"),
            F.sum("booking_value").alias("total_value"),
        )
    )
    lost = F.col("rides") - F.col("completed_rides")
    return counts.select(
        "pickup_location", "drop_location", "rides", "completed_rides",
        (F.lit(100.0) * lost / F.col("rides")).alias("cancel_rate_pct"), "total_value",
    )


# Reference SQL (DuckDB) stating each result over the stored tables.

_TOP_PICKUPS_CTE = """,
_top AS (SELECT pickup_location FROM rides WHERE pickup_location IS NOT NULL GROUP BY pickup_location
         ORDER BY count(*) DESC, pickup_location ASC LIMIT 10)"""

CANCEL_RATE_BY_PICKUP_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT pickup_location, count(*) AS rides, 100.0::DOUBLE * sum(cancelled_flag) / count(*) AS cancel_rate_pct
FROM rides WHERE pickup_location IS NOT NULL GROUP BY pickup_location
"""

PICKUP_STATUS_SHARE_SQL = "WITH" + RIDES_CTE_SQL + _TOP_PICKUPS_CTE + """,
_t AS (SELECT pickup_location, booking_status FROM rides
       WHERE booking_status IS NOT NULL AND pickup_location IN (SELECT pickup_location FROM _top)),
_c AS (SELECT pickup_location, booking_status, count(*) AS n FROM _t GROUP BY ALL),
_d AS (SELECT p.pickup_location, s.booking_status, COALESCE(_c.n, 0) AS n
       FROM (SELECT DISTINCT pickup_location FROM _t) p CROSS JOIN (SELECT DISTINCT booking_status FROM _t) s
       LEFT JOIN _c ON _c.pickup_location = p.pickup_location AND _c.booking_status = s.booking_status)
SELECT pickup_location, booking_status, 100.0::DOUBLE * n / sum(n) OVER (PARTITION BY pickup_location) AS pct
FROM _d
"""

_TOP_PICKUP_STATS_SQL = "WITH" + RIDES_CTE_SQL + _TOP_PICKUPS_CTE + """
SELECT pickup_location, count(*) AS n, avg({m}) AS mean, quantile_cont({m}, 0.25) AS q1,
       quantile_cont({m}, 0.5) AS median, quantile_cont({m}, 0.75) AS q3
FROM rides WHERE {m} IS NOT NULL AND pickup_location IN (SELECT pickup_location FROM _top)
GROUP BY pickup_location
"""

VALUE_STATS_BY_PICKUP_SQL = _TOP_PICKUP_STATS_SQL.replace("{m}", "booking_value")

CTAT_STATS_BY_PICKUP_SQL = _TOP_PICKUP_STATS_SQL.replace("{m}", "avg_ctat")

PEAK_HOUR_BY_PICKUP_SQL = "WITH" + RIDES_CTE_SQL + """,
_c AS (SELECT pickup_location, hour, count(*) AS n FROM rides
       WHERE pickup_location IS NOT NULL AND hour IS NOT NULL GROUP BY ALL),
_r AS (SELECT *, row_number() OVER (PARTITION BY pickup_location ORDER BY n DESC, hour ASC) AS rn,
              sum(n) OVER (PARTITION BY pickup_location) AS total FROM _c)
SELECT pickup_location, hour AS peak_hour, n AS peak_rides, CAST(total AS BIGINT) AS rides FROM _r WHERE rn = 1
"""

ROUTE_TOP_PAIRS_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT pickup_location, drop_location, count(*) AS rides, avg(booking_value) AS avg_value,
       avg(ride_distance) AS avg_distance
FROM rides WHERE pickup_location IS NOT NULL AND drop_location IS NOT NULL
GROUP BY ALL ORDER BY rides DESC, pickup_location, drop_location LIMIT 20
"""

PICKUP_DROP_FLOWS_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT pickup_location, drop_location, count(*) AS rides, count(*) FILTER (WHERE cancelled_flag = 0) AS completed_rides,
       100.0::DOUBLE * count(*) FILTER (WHERE cancelled_flag <> 0) / count(*) AS cancel_rate_pct, sum(booking_value) AS total_value
FROM rides WHERE pickup_location IS NOT NULL AND drop_location IS NOT NULL GROUP BY ALL
"""
