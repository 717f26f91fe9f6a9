"""Daily and monthly demand, anomalies, weekday status mix and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.parsing import weekday_name
from ridelens.operators.calendar import gap_free_daily, trailing_window
from ridelens.operators.crosstab import crosstab, share_within
from ridelens.plans.rides import RIDES_CTE_SQL


def daily_rides(rides: DataFrame) -> DataFrame:
    """Daily demand, completions, cancellation share and booked value per booking date."""
    return (
        rides.where(F.col("ride_date").isNotNull())
        .groupBy("ride_date")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count_if(F.col("cancelled_flag") == 0).alias("completed_rides"),
            F.sum("booking_value").alias("total_value"),
        )
        .select(
            "ride_date",
            "rides",
            "completed_rides",
            ((F.col("rides") - F.col("completed_rides")) * F.lit(100.0) / F.col("rides")).alias("cancel_rate_pct"),
            "total_value",
        )
        .orderBy("ride_date")
    )


def daily_counts(rides: DataFrame) -> DataFrame:
    """Bookings per calendar day on a gap-free calendar (0 for days without bookings)."""
    counts = (
        rides.where(F.col("ride_date").isNotNull()).groupBy("ride_date").agg(F.count(F.lit(1)).alias("rides"))
    )
    return gap_free_daily(counts, "ride_date", "rides")


def daily_rides_moving_avg(rides: DataFrame, days: int = 7) -> DataFrame:
    """Daily bookings on a gap-free calendar with a trailing average over ``days`` days."""
    trailing = trailing_window(daily_counts(rides), "ride_date", "rides", 0, days - 1)
    return trailing.select("ride_date", "rides", F.col("_mean").alias("avg_7d")).orderBy("ride_date")


def daily_demand_anomalies(rides: DataFrame, baseline_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose demand departs from the previous ``baseline_days`` days by more than ``threshold`` sigmas.

    Only days with a full baseline inside the series get a row.
    """
    base = trailing_window(daily_counts(rides), "ride_date", "rides", 1, baseline_days).where(
        F.col("_days") == baseline_days
    )
    z = F.when(F.col("_std") != 0, (F.col("rides") - F.col("_mean")) / F.col("_std"))
    return (
        base.select(
            "ride_date",
            "rides",
            F.col("_mean").alias("baseline_mean"),
            F.col("_std").alias("baseline_std"),
            z.alias("z_score"),
        )
        .withColumn("is_anomaly", F.coalesce(F.abs("z_score") > F.lit(threshold), F.lit(False)))
        .orderBy("ride_date")
    )


def monthly_kpis(rides: DataFrame) -> DataFrame:
    """Monthly demand, completion, value, arrival time, distance and active customers."""
    return (
        rides.where(F.col("ride_date").isNotNull())
        .groupBy(F.trunc("ride_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count_if(F.col("cancelled_flag") == 0).alias("completed_rides"),
            F.sum("booking_value").alias("total_value"),
            F.avg("booking_value").alias("avg_value"),
            F.avg("avg_ctat").alias("avg_ctat"),
            F.avg("ride_distance").alias("avg_distance"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .select(
            "month",
            "rides",
            "completed_rides",
            ((F.col("rides") - F.col("completed_rides")) * F.lit(100.0) / F.col("rides")).alias("cancel_rate_pct"),
            "total_value",
            "avg_value",
            "avg_ctat",
            "avg_distance",
            "customers",
        )
        .orderBy("month")
    )


def weekday_status_share(rides: DataFrame) -> DataFrame:
    """Status mix of each weekday; each weekday sums to 100, Monday is day 1."""
    dense = crosstab(rides, "booking_status", "day_order")
    return (
        share_within(dense, "day_order")
        .select("day_order", weekday_name("day_order").alias("day_of_week"), "booking_status", "pct")
        .orderBy("day_order", "booking_status")
    )


# Hours after the booking time within which a landed row still counts as on time.
ON_TIME_HOURS = 48

# Lag buckets between booking time and landing time: label and lower bound in hours.
LAG_BUCKETS = [("<1h", 0), ("1h-6h", 1), ("6h-24h", 6), ("1d-7d", 24), (">7d", 168)]


def lag_bucket(booking_ts: str = "booking_ts", loaded_at: str = "loaded_at") -> F.Column:
    """The lag bucket of ``loaded_at - booking_ts``; each bucket includes its lower bound."""
    b, l = F.col(booking_ts), F.col(loaded_at)
    expr = F.when(b.isNull(), F.lit("unknown")).when(l < b, F.lit("negative"))
    for (label, _), (_, next_hours) in zip(LAG_BUCKETS, LAG_BUCKETS[1:]):
        expr = expr.when(l < b + F.make_dt_interval(F.lit(0), F.lit(next_hours)), F.lit(label))
    return expr.otherwise(F.lit(LAG_BUCKETS[-1][0]))


def late_arrival_profile(rides: DataFrame) -> DataFrame:
    """How long after the booking time rows land, as counts and shares per lag bucket."""
    counts = rides.groupBy(lag_bucket().alias("lag_bucket")).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return counts.select("lag_bucket", "rows", (F.col("rows") * F.lit(100.0) / total).alias("pct")).orderBy(
        "lag_bucket"
    )


# Reference SQL (DuckDB) stating each result over the stored tables.

DAILY_RIDES_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT ride_date, count(*) AS rides, count(*) FILTER (WHERE cancelled_flag = 0) AS completed_rides,
       100.0::DOUBLE * (count(*) - count(*) FILTER (WHERE cancelled_flag = 0)) / count(*) AS cancel_rate_pct,
       sum(booking_value) AS total_value
FROM rides WHERE ride_date IS NOT NULL GROUP BY ride_date
"""

_GAP_FREE_CTE = """,
_c AS (SELECT ride_date, count(*) AS n FROM rides WHERE ride_date IS NOT NULL GROUP BY ride_date),
_days AS (SELECT CAST(d AS DATE) AS ride_date
          FROM (SELECT min(ride_date) AS lo, max(ride_date) AS hi FROM _c) b,
               generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)),
_s AS (SELECT _days.ride_date, CAST(COALESCE(_c.n, 0) AS BIGINT) AS rides
       FROM _days LEFT JOIN _c ON _c.ride_date = _days.ride_date)"""

DAILY_RIDES_MOVING_AVG_SQL = "WITH" + RIDES_CTE_SQL + _GAP_FREE_CTE + """
SELECT ride_date, rides, avg(rides) OVER (ORDER BY ride_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM _s
"""

DAILY_DEMAND_ANOMALIES_SQL = "WITH" + RIDES_CTE_SQL + _GAP_FREE_CTE + """,
_b AS (SELECT ride_date, rides,
              count(*) OVER w AS days, avg(rides) OVER w AS baseline_mean, stddev_samp(rides) OVER w AS baseline_std
       FROM _s WINDOW w AS (ORDER BY ride_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT ride_date, rides, baseline_mean, baseline_std,
       CASE WHEN baseline_std <> 0 THEN (rides - baseline_mean) / baseline_std END AS z_score,
       COALESCE(abs(CASE WHEN baseline_std <> 0 THEN (rides - baseline_mean) / baseline_std END) > 3, false)
         AS is_anomaly
FROM _b WHERE days = 28
"""

MONTHLY_KPIS_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT date_trunc('month', ride_date)::DATE AS month, count(*) AS rides,
       count(*) FILTER (WHERE cancelled_flag = 0) AS completed_rides,
       100.0::DOUBLE * (count(*) - count(*) FILTER (WHERE cancelled_flag = 0)) / count(*) AS cancel_rate_pct,
       sum(booking_value) AS total_value, avg(booking_value) AS avg_value, avg(avg_ctat) AS avg_ctat,
       avg(ride_distance) AS avg_distance, count(DISTINCT customer_id) AS customers
FROM rides WHERE ride_date IS NOT NULL GROUP BY ALL
"""

WEEKDAY_STATUS_SHARE_SQL = "WITH" + RIDES_CTE_SQL + """,
_t AS (SELECT day_order, day_of_week, booking_status FROM rides
       WHERE day_of_week IS NOT NULL AND booking_status IS NOT NULL),
_c AS (SELECT day_order, booking_status, count(*) AS n FROM _t GROUP BY ALL),
_d AS (SELECT w.day_order, w.day_of_week, s.booking_status, COALESCE(_c.n, 0) AS n
       FROM (SELECT DISTINCT day_order, day_of_week FROM _t) w CROSS JOIN (SELECT DISTINCT booking_status FROM _t) s
       LEFT JOIN _c ON _c.day_order = w.day_order AND _c.booking_status = s.booking_status)
SELECT day_order, day_of_week, booking_status, 100.0::DOUBLE * n / sum(n) OVER (PARTITION BY day_order) AS pct
FROM _d
"""

LATE_ARRIVAL_PROFILE_SQL = "WITH" + RIDES_CTE_SQL + """,
_b AS (SELECT CASE WHEN booking_ts IS NULL THEN 'unknown'
                   WHEN loaded_at < booking_ts THEN 'negative'
                   WHEN loaded_at < booking_ts + INTERVAL 1 HOUR THEN '<1h'
                   WHEN loaded_at < booking_ts + INTERVAL 6 HOUR THEN '1h-6h'
                   WHEN loaded_at < booking_ts + INTERVAL 24 HOUR THEN '6h-24h'
                   WHEN loaded_at < booking_ts + INTERVAL 168 HOUR THEN '1d-7d'
                   ELSE '>7d' END AS lag_bucket
       FROM rides)
SELECT lag_bucket, count(*) AS rows, 100.0::DOUBLE * count(*) / (SELECT count(*) FROM rides) AS pct
FROM _b GROUP BY lag_bucket
"""
