"""Each reusable operator applied on its own to the booking table.

These queries exercise one operator at a time over the whole table, so each
operator can be checked and timed in isolation; the analyses compose the
same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions import flag_not_equal, rounded_percent
from ridelens.functions import ordered_category as category_position
from ridelens.functions.parsing import WEEKDAYS
from ridelens.operators import crosstab as ct
from ridelens.operators import distribution as dist
from ridelens.operators import grouping as grp
from ridelens.operators import profile as prof
from ridelens.operators.numbering import numbered
from ridelens.plans.rides import BOOKING_COLUMNS, COMPLETED, RIDES_CTE_SQL, box_sql, prepare


def project_columns(raw: DataFrame) -> DataFrame:
    """The working columns of the ride table, derived and renamed in one projection."""
    rides = prepare(raw)
    return rides.select(
        "booking_id",
        F.col("hour").alias("Hour"),
        F.col("ride_date").alias("Date"),
        F.col("day_of_week").alias("DayOfWeek"),
        F.col("cancelled_flag").alias("Cancelled Flag"),
        F.col("ride_distance").alias("Ride Distance"),
        F.col("booking_value").alias("Price"),
        F.col("incomplete_flag").alias("Incomplete Flag"),
    )


def filter_not_equal(raw: DataFrame) -> DataFrame:
    """Booking rows whose status is not exactly ``Completed``, NULL status included."""
    return raw.where(~F.col("booking_status").eqNullSafe(F.lit(COMPLETED)))


def flag_not_equal_status(raw: DataFrame) -> DataFrame:
    """1 for every booking whose status is not exactly ``Completed`` (NULL included), else 0."""
    return raw.select("booking_id", "booking_status", flag_not_equal("booking_status", COMPLETED).alias("cancelled_flag"))


def drop_nulls(raw: DataFrame) -> DataFrame:
    """Rides with both a vehicle type and a readable distance."""
    return prepare(raw).dropna(subset=["vehicle_type", "ride_distance"]).select(
        "booking_id", "vehicle_type", "ride_distance"
    )


def fill_nulls(raw: DataFrame) -> DataFrame:
    """The incomplete-ride flag with missing values read as 0."""
    return prepare(raw).select("booking_id", "incomplete_rides", "incomplete_flag")


def keep_top_values(raw: DataFrame, k: int = 10) -> DataFrame:
    """Bookings from the k busiest pickup locations."""
    return grp.keep_top_values(raw, "pickup_location", k).select("booking_id", "pickup_location")


def row_count(raw: DataFrame) -> DataFrame:
    """Number of booking rows."""
    return prof.row_count(raw)


def null_counts(raw: DataFrame) -> DataFrame:
    """Missing values (NULL, and NaN in doubles) per column of the booking table."""
    return prof.null_counts(raw)


def non_null_counts(raw: DataFrame) -> DataFrame:
    """Non-missing values per column."""
    return prof.null_counts(raw).select(
        "column_name", (F.col("total") - F.col("null_count")).cast("long").alias("non_null")
    )


def distinct_counts(raw: DataFrame) -> DataFrame:
    """Exact non-missing and distinct counts per column of the booking table."""
    return prof.distinct_counts(raw)


def duplicate_row_count(raw: DataFrame) -> DataFrame:
    """Booking rows beyond the first copy of each identical row."""
    return prof.duplicate_row_count(raw)


def value_counts(raw: DataFrame) -> DataFrame:
    """Bookings per pickup location."""
    return grp.value_counts(raw, "pickup_location", "rides")


def group_size(raw: DataFrame) -> DataFrame:
    """Bookings per weekday and vehicle type, observed pairs only."""
    return grp.group_size(prepare(raw), ["day_of_week", "vehicle_type"])


def group_mean(raw: DataFrame) -> DataFrame:
    """Mean arrival time per vehicle type."""
    return grp.group_mean(prepare(raw), "vehicle_type", "avg_ctat", "avg_ctat")


def group_rate(raw: DataFrame) -> DataFrame:
    """Share of bookings not completed per vehicle type."""
    return grp.group_rate(prepare(raw), "vehicle_type", "cancelled_flag", "cancel_rate_pct")


def crosstab(raw: DataFrame) -> DataFrame:
    """Dense counts of vehicle type against payment method."""
    return ct.crosstab(raw, "vehicle_type", "payment_method")


def box_stats(raw: DataFrame) -> DataFrame:
    """Box-plot statistics of booking value per payment method."""
    return dist.box_stats(prepare(raw), "payment_method", "booking_value")


def box_outliers(raw: DataFrame) -> DataFrame:
    """Bookings whose ride distance lies beyond its vehicle type's fences."""
    rides = prepare(raw)
    box = dist.box_stats(rides, "vehicle_type", "ride_distance", fences=True)
    return dist.box_outliers(rides, box, "vehicle_type", "ride_distance").select(
        "booking_id", "vehicle_type", "ride_distance", "low_fence", "high_fence"
    )


def group_density(raw: DataFrame) -> DataFrame:
    """Kernel density of the arrival time per vehicle type on a 100-point grid."""
    return dist.group_density(prepare(raw), "vehicle_type", "avg_ctat")


def group_quartiles(raw: DataFrame) -> DataFrame:
    """Quartiles of ride distance per vehicle type."""
    return dist.quantiles(prepare(raw), "vehicle_type", "ride_distance", dist.QUARTILES)


def crosstab_column_pct(raw: DataFrame) -> DataFrame:
    """Hour-by-status counts as a share of each status column."""
    dense = ct.crosstab(prepare(raw), "booking_status", "hour")
    return ct.share_within(dense, "booking_status")


def crosstab_row_pct(raw: DataFrame) -> DataFrame:
    """Vehicle-by-payment counts as a share of each vehicle row."""
    return ct.share_within(ct.crosstab(raw, "vehicle_type", "payment_method"), "vehicle_type")


def sort_by_measure(raw: DataFrame) -> DataFrame:
    """Pickup locations by bookings, most first, ties by name, with their position."""
    counts = grp.value_counts(raw, "pickup_location", "rides")
    placed = numbered(counts, F.col("rides").desc(), F.col("pickup_location").asc())
    return grp.sort_by_measure(placed.withColumn("position", F.col("position").cast("int")), "rides", "pickup_location")


def sort_by_key(raw: DataFrame) -> DataFrame:
    """Bookings per hour in hour order, with their position."""
    counts = grp.group_size(prepare(raw), "hour")
    return counts.withColumn("position", F.row_number().over(Window.orderBy("hour"))).orderBy("hour")


def top_values(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest drop locations."""
    return grp.top_values(raw, "drop_location", k)


def ordered_category(raw: DataFrame) -> DataFrame:
    """Weekday names that occur with their position in the Monday-first order."""
    rides = prepare(raw).where(F.col("day_of_week").isNotNull())
    return (
        rides.select("day_of_week").distinct()
        .withColumn("position", category_position("day_of_week", WEEKDAYS))
        .orderBy("position")
    )


def parse_time(raw: DataFrame) -> DataFrame:
    """Time of day of every booking: hour, minute and second, NULL when unreadable."""
    return prepare(raw).select("booking_id", "time_text", "hour", "minute", "second")


def hour_of_day(raw: DataFrame) -> DataFrame:
    """Hour of every booking's time text, NULL when the text is not a valid time."""
    return prepare(raw).select("booking_id", "time_text", "hour")


def parse_date(raw: DataFrame) -> DataFrame:
    """Calendar date of every booking's date text, NULL unless a real date."""
    return prepare(raw).select("booking_id", "date_text", "ride_date")


def day_name(raw: DataFrame) -> DataFrame:
    """Weekday name of every booking date."""
    return prepare(raw).select("booking_id", "ride_date", "day_of_week")


def to_numeric(raw: DataFrame) -> DataFrame:
    """Ride distance of every booking's distance text, NULL unless a decimal number."""
    return prepare(raw).select("booking_id", "ride_distance_text", "ride_distance")


def percent(raw: DataFrame) -> DataFrame:
    """Share of all bookings per status label, rounded half to even to two decimals."""
    counts = grp.value_counts(raw, "booking_status", "rides")
    total = raw.agg(F.count(F.lit(1))).scalar()
    return counts.withColumn("pct", rounded_percent("rides", total))


# Reference SQL (DuckDB) stating each result over the stored tables.

PROJECT_COLUMNS_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT booking_id, hour AS "Hour", ride_date AS "Date", day_of_week AS "DayOfWeek", cancelled_flag AS "Cancelled Flag",
       ride_distance AS "Ride Distance", booking_value AS "Price", incomplete_flag AS "Incomplete Flag"
FROM rides
"""

FILTER_NOT_EQUAL_SQL = "SELECT * FROM ride_bookings WHERE booking_status IS DISTINCT FROM 'Completed'"

FLAG_NOT_EQUAL_SQL = """
SELECT booking_id, booking_status,
       CAST(CASE WHEN booking_status IS DISTINCT FROM 'Completed' THEN 1 ELSE 0 END AS INTEGER) AS cancelled_flag
FROM ride_bookings
"""

DROP_NULLS_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT booking_id, vehicle_type, ride_distance FROM rides WHERE vehicle_type IS NOT NULL AND ride_distance IS NOT NULL
"""

FILL_NULLS_SQL = "WITH" + RIDES_CTE_SQL + "\nSELECT booking_id, incomplete_rides, incomplete_flag FROM rides"

KEEP_TOP_VALUES_SQL = """
WITH _top AS (SELECT pickup_location FROM ride_bookings WHERE pickup_location IS NOT NULL GROUP BY pickup_location
              ORDER BY count(*) DESC, pickup_location LIMIT 10)
SELECT booking_id, pickup_location FROM ride_bookings WHERE pickup_location IN (SELECT pickup_location FROM _top)
"""

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM ride_bookings"

VALUE_COUNTS_SQL = """
SELECT pickup_location, count(*) AS rides FROM ride_bookings WHERE pickup_location IS NOT NULL GROUP BY ALL
"""

GROUP_SIZE_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT day_of_week, vehicle_type, count(*) AS rides FROM rides
WHERE day_of_week IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY ALL
"""

GROUP_MEAN_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT vehicle_type, avg(avg_ctat) AS avg_ctat FROM rides WHERE vehicle_type IS NOT NULL GROUP BY ALL
"""

GROUP_RATE_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT vehicle_type, 100.0::DOUBLE * avg(cancelled_flag) AS cancel_rate_pct FROM rides
WHERE vehicle_type IS NOT NULL GROUP BY ALL
"""

CROSSTAB_SQL = """
WITH _t AS (SELECT vehicle_type, payment_method FROM ride_bookings
            WHERE vehicle_type IS NOT NULL AND payment_method IS NOT NULL),
_c AS (SELECT vehicle_type, payment_method, count(*) AS n FROM _t GROUP BY ALL)
SELECT v.vehicle_type, p.payment_method, CAST(COALESCE(_c.n, 0) AS BIGINT) AS rides
FROM (SELECT DISTINCT vehicle_type FROM _t) v CROSS JOIN (SELECT DISTINCT payment_method FROM _t) p
LEFT JOIN _c ON _c.vehicle_type = v.vehicle_type AND _c.payment_method = p.payment_method
"""

BOX_STATS_SQL = "WITH" + RIDES_CTE_SQL + "," + box_sql("rides", "payment_method", "booking_value", "payment_method")

GROUP_QUARTILES_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT vehicle_type, count(*) AS n, quantile_cont(ride_distance, 0.25) AS q1,
       quantile_cont(ride_distance, 0.5) AS median, quantile_cont(ride_distance, 0.75) AS q3
FROM rides WHERE vehicle_type IS NOT NULL AND ride_distance IS NOT NULL GROUP BY ALL
"""

CROSSTAB_ROW_PCT_SQL = """
WITH _t AS (SELECT vehicle_type, payment_method FROM ride_bookings
            WHERE vehicle_type IS NOT NULL AND payment_method IS NOT NULL),
_c AS (SELECT vehicle_type, payment_method, count(*) AS n FROM _t GROUP BY ALL),
_d AS (SELECT v.vehicle_type, p.payment_method, CAST(COALESCE(_c.n, 0) AS BIGINT) AS rides
       FROM (SELECT DISTINCT vehicle_type FROM _t) v CROSS JOIN (SELECT DISTINCT payment_method FROM _t) p
       LEFT JOIN _c ON _c.vehicle_type = v.vehicle_type AND _c.payment_method = p.payment_method)
SELECT vehicle_type, payment_method, rides, 100.0::DOUBLE * rides / sum(rides) OVER (PARTITION BY vehicle_type) AS pct
FROM _d
"""

TOP_VALUES_SQL = """
SELECT drop_location, count(*) AS rides FROM ride_bookings WHERE drop_location IS NOT NULL GROUP BY ALL
ORDER BY rides DESC, drop_location LIMIT 10
"""

HOUR_OF_DAY_SQL = "WITH" + RIDES_CTE_SQL + "\nSELECT booking_id, time_text, hour FROM rides"

PARSE_TIME_SQL = "WITH" + RIDES_CTE_SQL + "\nSELECT booking_id, time_text, hour, minute, second FROM rides"

PARSE_DATE_SQL = "WITH" + RIDES_CTE_SQL + "\nSELECT booking_id, date_text, ride_date FROM rides"

DAY_NAME_SQL = "WITH" + RIDES_CTE_SQL + "\nSELECT booking_id, ride_date, day_of_week FROM rides"

TO_NUMERIC_SQL = "WITH" + RIDES_CTE_SQL + "\nSELECT booking_id, ride_distance_text, ride_distance FROM rides"

PERCENT_SQL = """
SELECT booking_status, count(*) AS rides,
       round_even(CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM ride_bookings) * 100 * 100, 0) / 100 AS pct
FROM ride_bookings WHERE booking_status IS NOT NULL GROUP BY ALL
"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS total, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if d else ''}) AS null_count FROM ride_bookings"
    for c, d in BOOKING_COLUMNS
)

NON_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE NOT ({c} IS NULL{' OR isnan(' + c + ')' if d else ''})) "
    f"AS non_null FROM ride_bookings"
    for c, d in BOOKING_COLUMNS
)

DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values "
    f"FROM (SELECT {'CASE WHEN isnan(' + c + ') THEN NULL ELSE ' + c + ' END' if d else c} AS {c} FROM ride_bookings)"
    for c, d in BOOKING_COLUMNS
)

DUPLICATE_ROW_COUNT_SQL = """
SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ride_bookings)) AS duplicated_rows FROM ride_bookings
"""

CROSSTAB_COLUMN_PCT_SQL = "WITH" + RIDES_CTE_SQL + """,
_t AS (SELECT booking_status, hour FROM rides WHERE booking_status IS NOT NULL AND hour IS NOT NULL),
_c AS (SELECT booking_status, hour, count(*) AS n FROM _t GROUP BY ALL),
_d AS (SELECT s.booking_status, h.hour, CAST(COALESCE(_c.n, 0) AS BIGINT) AS rides
       FROM (SELECT DISTINCT booking_status FROM _t) s CROSS JOIN (SELECT DISTINCT hour FROM _t) h
       LEFT JOIN _c ON _c.booking_status = s.booking_status AND _c.hour = h.hour)
SELECT booking_status, hour, rides, 100.0::DOUBLE * rides / sum(rides) OVER (PARTITION BY booking_status) AS pct FROM _d
"""

BOX_OUTLIERS_SQL = "WITH" + RIDES_CTE_SQL + """,
_g AS (SELECT booking_id, vehicle_type, ride_distance FROM rides WHERE vehicle_type IS NOT NULL AND ride_distance IS NOT NULL),
_f AS (SELECT vehicle_type, quantile_cont(ride_distance, 0.25) AS q1, quantile_cont(ride_distance, 0.75) AS q3
       FROM _g GROUP BY vehicle_type)
SELECT booking_id, _g.vehicle_type, ride_distance, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM _g JOIN _f ON _g.vehicle_type = _f.vehicle_type
WHERE ride_distance < q1 - 1.5 * (q3 - q1) OR ride_distance > q3 + 1.5 * (q3 - q1)
"""

SORT_BY_MEASURE_SQL = """
SELECT pickup_location, count(*) AS rides,
       CAST(row_number() OVER (ORDER BY count(*) DESC, pickup_location) AS INTEGER) AS position
FROM ride_bookings WHERE pickup_location IS NOT NULL GROUP BY pickup_location
"""

SORT_BY_KEY_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT hour, count(*) AS rides, CAST(row_number() OVER (ORDER BY hour) AS INTEGER) AS position
FROM rides WHERE hour IS NOT NULL GROUP BY hour
"""

ORDERED_CATEGORY_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT DISTINCT day_of_week, day_order AS position FROM rides WHERE day_of_week IS NOT NULL
"""
