"""Demand, price, arrival time and cancellations by hour of day.

Hour of day pools all dates; rows whose time does not parse are left out of
analyses grouped by hour and still count everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.parsing import weekday_name
from ridelens.operators.crosstab import crosstab, densify, share_within, sparse_counts
from ridelens.operators.distribution import box_stats
from ridelens.operators.grouping import (
    group_mean,
    group_rides_and_rate,
    group_size,
    keep_top_values,
)
from ridelens.plans.rides import RIDES_CTE_SQL, box_sql


def rides_per_hour(rides: DataFrame) -> DataFrame:
    """Bookings of any status per hour, sorted by hour."""
    return group_size(rides, "hour").orderBy("hour")


def avg_value_per_hour(rides: DataFrame) -> DataFrame:
    """Mean booking value per hour; NULL for an hour without a value."""
    return group_mean(rides, "hour", "booking_value", "avg_booking_value").orderBy("hour")


def rides_by_hour_vehicle(rides: DataFrame) -> DataFrame:
    """Demand per hour and vehicle type, observed pairs only."""
    return group_size(rides, ["hour", "vehicle_type"]).orderBy("hour", "vehicle_type")


def avg_ctat_per_hour(rides: DataFrame) -> DataFrame:
    """Unweighted mean of the average customer time to arrival per hour."""
    return group_mean(rides, "hour", "avg_ctat", "avg_ctat").orderBy("hour")


def ctat_box_by_hour(rides: DataFrame) -> DataFrame:
    """Box-plot statistics of the average customer time to arrival per hour."""
    return box_stats(rides, "hour", "avg_ctat").orderBy("hour")


def hourly_value_box(rides: DataFrame) -> DataFrame:
    """Box-plot statistics of the booking value per hour, to see when prices spread."""
    return box_stats(rides, "hour", "booking_value").orderBy("hour")


def _top_places_by_hour(rides: DataFrame, place: str, k: int = 10) -> DataFrame:
    # Places are ranked over all rows, before rows without an hour are dropped,
    # so fewer than k places can remain in the matrix.
    top = keep_top_values(rides, place, k)
    return densify(sparse_counts(top, place, "hour"), place, "hour").select("hour", place, "rides")


def top_pickups_by_hour(rides: DataFrame, k: int = 10) -> DataFrame:
    """Hourly demand for the k busiest pickup locations overall, as a dense matrix."""
    return _top_places_by_hour(rides, "pickup_location", k).orderBy("hour", "pickup_location")


def top_drops_by_hour(rides: DataFrame, k: int = 10) -> DataFrame:
    """Hourly demand for the k busiest drop locations overall, as a dense matrix."""
    return _top_places_by_hour(rides, "drop_location", k).orderBy("hour", "drop_location")


def rides_by_weekday_hour(rides: DataFrame) -> DataFrame:
    """Demand per weekday and hour, Monday first, observed pairs only.

    Rows group by weekday number; the name is attached to the aggregated rows.
    """
    return (
        group_size(rides, ["day_order", "hour"])
        .select("day_order", weekday_name("day_order").alias("day_of_week"), "hour", "rides")
        .orderBy("day_order", "hour")
    )


def rides_by_hour_status(rides: DataFrame) -> DataFrame:
    """Bookings per hour and exact status label, observed pairs only."""
    return group_size(rides, ["hour", "booking_status"]).orderBy("hour", "booking_status")


def hour_status_matrix(rides: DataFrame) -> DataFrame:
    """Bookings per hour and status as a dense matrix with zero cells."""
    counts = sparse_counts(rides, "booking_status", "hour")
    return densify(counts, "booking_status", "hour").select("hour", "booking_status", "rides").orderBy(
        "hour", "booking_status"
    )


def cancel_rate_by_hour(rides: DataFrame) -> DataFrame:
    """Share of bookings per hour whose status is anything but ``Completed`` (NULL included)."""
    return (
        group_rides_and_rate(rides, "hour", "cancelled_flag")
        .select("hour", "cancel_rate_pct")
        .orderBy("hour")
    )


def cancel_rate_by_vehicle_hour(rides: DataFrame) -> DataFrame:
    """Bookings and share not completed per vehicle type and hour."""
    return group_rides_and_rate(rides, ["vehicle_type", "hour"]).orderBy("vehicle_type", "hour")


def vehicle_share_by_hour(rides: DataFrame) -> DataFrame:
    """Vehicle-type mix of each hour; each hour sums to 100, with 0 for absent types."""
    counts = sparse_counts(rides, "vehicle_type", "hour")
    dense = densify(counts, "vehicle_type", "hour")
    return share_within(dense, "hour").select("hour", "vehicle_type", "pct").orderBy("hour", "vehicle_type")


def reason_by_hour(rides: DataFrame) -> DataFrame:
    """Why rides fail at each hour: reasons of bookings not completed, as a dense matrix; each hour sums to 100."""
    failed = rides.where(F.col("cancelled_flag") == 1)
    dense = crosstab(failed, "incomplete_rides_reason", "hour")
    return share_within(dense, "hour").select("hour", "incomplete_rides_reason", "rides", "pct").orderBy(
        "hour", "incomplete_rides_reason"
    )


# Reference SQL (DuckDB) stating each result over the stored tables.
RIDES_PER_HOUR_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT hour, count(*) AS rides FROM rides WHERE hour IS NOT NULL GROUP BY hour
"""

AVG_VALUE_PER_HOUR_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT hour, avg(booking_value) AS avg_booking_value FROM rides WHERE hour IS NOT NULL GROUP BY hour
"""

RIDES_BY_HOUR_VEHICLE_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT hour, vehicle_type, count(*) AS rides FROM rides
WHERE hour IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY hour, vehicle_type
"""

AVG_CTAT_PER_HOUR_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT hour, avg(avg_ctat) AS avg_ctat FROM rides WHERE hour IS NOT NULL GROUP BY hour
"""

CTAT_BOX_BY_HOUR_SQL = "WITH" + RIDES_CTE_SQL + "," + box_sql("rides", "hour", "avg_ctat", "hour")

HOURLY_VALUE_BOX_SQL = "WITH" + RIDES_CTE_SQL + "," + box_sql("rides", "hour", "booking_value", "hour")

_TOP_PLACE_BY_HOUR_SQL = "WITH" + RIDES_CTE_SQL + """,
_top AS (SELECT {place} FROM rides WHERE {place} IS NOT NULL GROUP BY {place}
         ORDER BY count(*) DESC, {place} ASC LIMIT 10),
_t AS (SELECT hour, {place} FROM rides WHERE hour IS NOT NULL AND {place} IN (SELECT {place} FROM _top)),
_c AS (SELECT hour, {place}, count(*) AS n FROM _t GROUP BY hour, {place})
SELECT h.hour, p.{place}, CAST(COALESCE(_c.n, 0) AS BIGINT) AS rides
FROM (SELECT DISTINCT hour FROM _t) h CROSS JOIN (SELECT DISTINCT {place} FROM _t) p
LEFT JOIN _c ON _c.hour = h.hour AND _c.{place} = p.{place}
"""

TOP_PICKUPS_BY_HOUR_SQL = _TOP_PLACE_BY_HOUR_SQL.replace("{place}", "pickup_location")

TOP_DROPS_BY_HOUR_SQL = _TOP_PLACE_BY_HOUR_SQL.replace("{place}", "drop_location")

RIDES_BY_WEEKDAY_HOUR_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT day_order, day_of_week, hour, count(*) AS rides FROM rides
WHERE day_of_week IS NOT NULL AND hour IS NOT NULL GROUP BY day_order, day_of_week, hour
"""

RIDES_BY_HOUR_STATUS_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT hour, booking_status, count(*) AS rides FROM rides
WHERE hour IS NOT NULL AND booking_status IS NOT NULL GROUP BY hour, booking_status
"""

HOUR_STATUS_MATRIX_SQL = "WITH" + RIDES_CTE_SQL + """,
_t AS (SELECT hour, booking_status FROM rides WHERE hour IS NOT NULL AND booking_status IS NOT NULL),
_c AS (SELECT hour, booking_status, count(*) AS n FROM _t GROUP BY ALL)
SELECT h.hour, s.booking_status, CAST(COALESCE(_c.n, 0) AS BIGINT) AS rides
FROM (SELECT DISTINCT hour FROM _t) h CROSS JOIN (SELECT DISTINCT booking_status FROM _t) s
LEFT JOIN _c ON _c.hour = h.hour AND _c.booking_status = s.booking_status
"""

CANCEL_RATE_BY_HOUR_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT hour, 100.0::DOUBLE * sum(cancelled_flag) / count(*) AS cancel_rate_pct
FROM rides WHERE hour IS NOT NULL GROUP BY hour
"""

CANCEL_RATE_BY_VEHICLE_HOUR_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT vehicle_type, hour, count(*) AS rides, 100.0::DOUBLE * sum(cancelled_flag) / count(*) AS cancel_rate_pct
FROM rides WHERE hour IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY vehicle_type, hour
"""

VEHICLE_SHARE_BY_HOUR_SQL = "WITH" + RIDES_CTE_SQL + """,
_t AS (SELECT hour, vehicle_type FROM rides WHERE hour IS NOT NULL AND vehicle_type IS NOT NULL),
_c AS (SELECT hour, vehicle_type, count(*) AS n FROM _t GROUP BY ALL),
_d AS (SELECT h.hour, v.vehicle_type, COALESCE(_c.n, 0) AS n
       FROM (SELECT DISTINCT hour FROM _t) h CROSS JOIN (SELECT DISTINCT vehicle_type FROM _t) v
       LEFT JOIN _c ON _c.hour = h.hour AND _c.vehicle_type = v.vehicle_type)
SELECT hour, vehicle_type, 100.0::DOUBLE * n / sum(n) OVER (PARTITION BY hour) AS pct FROM _d
"""

REASON_BY_HOUR_SQL = "WITH" + RIDES_CTE_SQL + """,
_t AS (SELECT hour, incomplete_rides_reason AS reason FROM rides
       WHERE cancelled_flag = 1 AND hour IS NOT NULL AND incomplete_rides_reason IS NOT NULL),
_c AS (SELECT hour, reason, count(*) AS n FROM _t GROUP BY ALL),
_d AS (SELECT x.hour, y.reason, COALESCE(_c.n, 0) AS n
       FROM (SELECT DISTINCT hour FROM _t) x CROSS JOIN (SELECT DISTINCT reason FROM _t) y
       LEFT JOIN _c ON _c.hour = x.hour AND _c.reason = y.reason)
SELECT hour, reason AS incomplete_rides_reason, CAST(n AS BIGINT) AS rides,
       100.0::DOUBLE * n / sum(n) OVER (PARTITION BY hour) AS pct FROM _d
"""
