"""The booking table and the derived columns every ride analysis uses.

``prepare`` adds all parsed and derived columns in one projection and drops
no rows: a row with a bad time still counts in analyses that do not group by
hour. Catalyst prunes whatever a given analysis does not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import (
    day_order,
    flag_not_equal,
    nan_to_null,
    parse_date,
    parse_time_parts,
    to_number,
)
from ridelens.functions.parsing import weekday_name

# Status that marks a served booking; every other status (and NULL) is "not completed".
COMPLETED = "Completed"

# The status labels the booking system is known to emit, exactly as spelled.
KNOWN_STATUSES = [
    "Completed",
    "Incomplete",
    "Cancelled by Driver",
    "Cancelled by Rider",
    "Driver Not Found",
]

# Text columns that hold category labels.
LABEL_COLUMNS = [
    "booking_status",
    "vehicle_type",
    "pickup_location",
    "drop_location",
    "incomplete_rides_reason",
    "payment_method",
]

# Columns of the stored booking table, each with whether it holds doubles.
BOOKING_COLUMNS = [
    ("booking_id", False),
    ("date_text", False),
    ("time_text", False),
    ("booking_status", False),
    ("customer_id", False),
    ("vehicle_type", False),
    ("pickup_location", False),
    ("drop_location", False),
    ("avg_ctat", True),
    ("incomplete_rides", True),
    ("incomplete_rides_reason", False),
    ("booking_value", True),
    ("ride_distance_text", False),
    ("customer_rating", True),
    ("driver_rating", True),
    ("payment_method", False),
    ("loaded_at", False),
]

# Columns of the prepared rides table.
PREPARED_COLUMNS = [
    "booking_id",
    "loaded_at",
    "hour",
    "ride_date",
    "day_of_week",
    "day_order",
    "cancelled_flag",
    "ride_distance",
    "avg_ctat",
    "booking_value",
    "incomplete_flag",
]


def prepare(raw: DataFrame) -> DataFrame:
    """Raw booking rows plus the parsed and derived columns, one row per input row.

    * ``hour``, ``minute``, ``second``: from ``time_text`` (``H:M:S``), NULL if invalid.
    * ``ride_date``: from ``date_text`` (``Y-M-D``), NULL unless a real date.
    * ``day_of_week`` / ``day_order``: weekday name and number, Monday = 1.
    * ``booking_ts``: ``ride_date`` plus the time of day, NULL if either is NULL.
    * ``cancelled_flag``: 0 for status exactly ``Completed``, else 1 (NULL included).
    * ``ride_distance``: trimmed ``ride_distance_text`` if it is a decimal number.
    * ``avg_ctat``, ``booking_value``: NaN becomes NULL.
    * ``incomplete_flag``: ``incomplete_rides`` with NULL and NaN read as 0.

    Every column is a plain projection, so Catalyst keeps only the columns an
    analysis reads and the scan prunes the rest. Filters on parsed columns
    are pushed below the projection by repeating the parse expression, which
    costs CPU per row; jobs that run many analyses write the prepared table
    once (:func:`write_prepared_rides`) and read parsed columns from there.
    """
    cols = set(raw.columns)
    derived = {}
    if "time_text" in cols:
        h, m, s = parse_time_parts("time_text")
        derived.update({"hour": h, "minute": m, "second": s})
    if "date_text" in cols:
        derived["ride_date"] = parse_date("date_text")
    if "booking_status" in cols:
        derived["cancelled_flag"] = flag_not_equal("booking_status", COMPLETED)
    if "ride_distance_text" in cols:
        derived["ride_distance"] = to_number("ride_distance_text", trim=True)
    for measure in ("avg_ctat", "booking_value", "customer_rating", "driver_rating"):
        if measure in cols:
            derived[measure] = nan_to_null(F.col(measure).cast("double"))
    if "incomplete_rides" in cols:
        derived["incomplete_flag"] = F.coalesce(
            nan_to_null(F.col("incomplete_rides").cast("double")), F.lit(0.0)
        )
    rides = raw.withColumns(derived)
    if "ride_date" in derived:
        rides = rides.withColumns(
            {"day_order": day_order("ride_date"), "day_of_week": weekday_name(day_order("ride_date"))}
        )
        if "hour" in derived:
            rides = rides.withColumn(
                "booking_ts",
                F.col("ride_date").cast("timestamp_ntz")
                + F.make_dt_interval(F.lit(0), F.col("hour"), F.col("minute"), F.col("second").cast("decimal(18,6)")),
            )
    return rides


def prepared_rides(raw: DataFrame) -> DataFrame:
    """The prepared rides table: key columns and the derived columns analyses use."""
    return prepare(raw).select(*PREPARED_COLUMNS)


def write_prepared_rides(raw: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the prepared rides table once, so later analyses read parsed columns from Parquet."""
    prepared_rides(raw).write.mode(mode).parquet(path)


# Reference SQL (DuckDB) for the prepared rides: the same derivations stated
# over the stored ``ride_bookings`` table, used as a common table expression
# by the reference SQL of every ride analysis.
RIDES_CTE_SQL = r"""
_parts AS (
  SELECT *,
    TRY_CAST(regexp_extract(time_text, '^(\d{1,2}):(\d{1,2}):(\d{1,2})$', 1) AS INTEGER) AS _th,
    TRY_CAST(regexp_extract(time_text, '^(\d{1,2}):(\d{1,2}):(\d{1,2})$', 2) AS INTEGER) AS _tm,
    TRY_CAST(regexp_extract(time_text, '^(\d{1,2}):(\d{1,2}):(\d{1,2})$', 3) AS INTEGER) AS _ts,
    CASE WHEN regexp_matches(date_text, '^\d{4}-\d{1,2}-\d{1,2}$')
         THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS ride_date,
    CASE WHEN regexp_matches(trim(ride_distance_text), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
         THEN TRY_CAST(trim(ride_distance_text) AS DOUBLE) END AS ride_distance
  FROM ride_bookings
),
_timed AS (
  SELECT * EXCLUDE (_th, _tm, _ts, avg_ctat, booking_value, customer_rating, driver_rating),
    CASE WHEN _th BETWEEN 0 AND 23 AND _tm BETWEEN 0 AND 59 AND _ts BETWEEN 0 AND 59 THEN _th END AS hour,
    CASE WHEN _th BETWEEN 0 AND 23 AND _tm BETWEEN 0 AND 59 AND _ts BETWEEN 0 AND 59 THEN _tm END AS minute,
    CASE WHEN _th BETWEEN 0 AND 23 AND _tm BETWEEN 0 AND 59 AND _ts BETWEEN 0 AND 59 THEN _ts END AS second,
    CASE WHEN isnan(avg_ctat) THEN NULL ELSE avg_ctat END AS avg_ctat,
    CASE WHEN isnan(booking_value) THEN NULL ELSE booking_value END AS booking_value,
    CASE WHEN isnan(customer_rating) THEN NULL ELSE customer_rating END AS customer_rating,
    CASE WHEN isnan(driver_rating) THEN NULL ELSE driver_rating END AS driver_rating,
    COALESCE(CASE WHEN isnan(incomplete_rides) THEN NULL ELSE incomplete_rides END, 0.0) AS incomplete_flag,
    CAST(CASE WHEN booking_status IS DISTINCT FROM 'Completed' THEN 1 ELSE 0 END AS INTEGER) AS cancelled_flag
  FROM _parts
),
rides AS (
  SELECT *,
    dayname(ride_date) AS day_of_week,
    CAST(isodow(ride_date) AS INTEGER) AS day_order,
    CAST(ride_date AS TIMESTAMP) + to_hours(hour) + to_minutes(minute) + to_seconds(second) AS booking_ts
  FROM _timed
)"""

PREPARE_RIDES_SQL = (
    "WITH"
    + RIDES_CTE_SQL
    + r"""
SELECT booking_id, loaded_at, hour, ride_date, day_of_week, day_order, cancelled_flag,
       ride_distance, avg_ctat, booking_value, incomplete_flag
FROM rides
"""
)


def box_sql(source: str, key: str, value: str, key_name: str, fences: bool = False) -> str:
    """Reference SQL text for box-plot statistics of ``value`` per ``key`` over ``source`` rows."""
    extra = ", lo AS low_fence, hi AS high_fence" if fences else ""
    return f"""
_g AS (SELECT {key} AS _k, {value} AS _v FROM {source} WHERE {key} IS NOT NULL AND {value} IS NOT NULL),
_q AS (SELECT _k, count(*) AS n, quantile_cont(_v, 0.25) AS q1, quantile_cont(_v, 0.5) AS median,
              quantile_cont(_v, 0.75) AS q3 FROM _g GROUP BY _k),
_f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM _q)
SELECT _f._k AS {key_name}, n, q1, median, q3,
       least(q1, min(_v) FILTER (WHERE _v >= lo)) AS whisker_low,
       greatest(q3, max(_v) FILTER (WHERE _v <= hi)) AS whisker_high,
       count(*) FILTER (WHERE _v < lo OR _v > hi) AS outliers{extra}
FROM _f JOIN _g ON _f._k = _g._k
GROUP BY _f._k, n, q1, median, q3, lo, hi
"""
