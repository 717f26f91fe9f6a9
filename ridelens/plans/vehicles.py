"""Vehicle types, statuses, payment methods and ratings: mixes and distributions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.parsing import weekday_name
from ridelens.operators.crosstab import crosstab, share_within
from ridelens.operators.distribution import (
    BOX_COLUMNS,
    QUARTILES,
    box_from_weighted,
    box_outliers,
    box_stats,
    group_violin,
    quantiles,
    weighted_values,
)
from ridelens.operators.grouping import not_null
from ridelens.operators.numbering import numbered
from ridelens.plans.rides import RIDES_CTE_SQL, box_sql
from ridelens.session import broadcast_up_to, stored

# Measures whose whole-table fences and outliers are reported.
MEASURES = ["avg_ctat", "booking_value", "ride_distance"]

# Measures whose correlations are reported, in the order of the pairs.
CORRELATED_MEASURES = ["avg_ctat", "booking_value", "customer_rating", "driver_rating", "ride_distance"]

# Dimensions of the dashboard's cube, each with its place and width in the number of a cell.
# All bits set stand for all values.
CUBE_BITS = {"hour": (0, 5), "day_of_week": (5, 4), "vehicle_type": (9, 27), "pickup_location": (36, 27)}


def status_share_by_vehicle(rides: DataFrame) -> DataFrame:
    """Status mix of each vehicle type; each vehicle's column sums to 100."""
    dense = crosstab(rides, "vehicle_type", "booking_status")
    return share_within(dense, "vehicle_type").select("booking_status", "vehicle_type", "pct").orderBy(
        "booking_status", "vehicle_type"
    )


def distance_violin_by_vehicle(rides: DataFrame, points: int = 100) -> DataFrame:
    """Kernel density and quartiles of ride distance per vehicle type."""
    return (
        group_violin(rides, "vehicle_type", "ride_distance", points)
        .select("vehicle_type", "grid_index", "ride_distance", "density", "q1", "median", "q3")
        .orderBy("vehicle_type", "grid_index")
    )


def ctat_box_by_vehicle(rides: DataFrame) -> DataFrame:
    """Box-plot statistics of the average customer time to arrival per vehicle type."""
    return box_stats(rides, "vehicle_type", "avg_ctat").orderBy("vehicle_type")


def value_box_by_vehicle(rides: DataFrame) -> DataFrame:
    """Box-plot statistics of booking value per vehicle type."""
    return box_stats(rides, "vehicle_type", "booking_value").orderBy("vehicle_type")


def value_box_by_status(rides: DataFrame) -> DataFrame:
    """Box-plot statistics of booking value per exact status label."""
    return box_stats(rides, "booking_status", "booking_value").orderBy("booking_status")


def distance_box_by_status(rides: DataFrame) -> DataFrame:
    """Box-plot statistics of ride distance per exact status label."""
    return box_stats(rides, "booking_status", "ride_distance").orderBy("booking_status")


def incomplete_reason_share(rides: DataFrame) -> DataFrame:
    """Reason mix per vehicle type among bookings not completed that give a reason.

    A NULL status counts as not completed. Each vehicle's shares sum to 100.
    """
    not_completed = rides.where(~F.col("booking_status").eqNullSafe(F.lit("Completed")))
    dense = crosstab(not_completed, "vehicle_type", "incomplete_rides_reason")
    return share_within(dense, "vehicle_type").select("vehicle_type", "incomplete_rides_reason", "pct").orderBy(
        "vehicle_type", "incomplete_rides_reason"
    )


def incomplete_rate_by_vehicle(rides: DataFrame) -> DataFrame:
    """Share of bookings per vehicle type without and with the incomplete-ride flag.

    Status plays no part: a cancelled booking without the flag counts as not incomplete.
    """
    share = (
        rides.where(F.col("vehicle_type").isNotNull())
        .groupBy("vehicle_type")
        .agg((F.avg((F.col("incomplete_flag") != 0).cast("double")) * F.lit(100.0)).alias("incomplete_pct"))
    )
    return share.select(
        "vehicle_type", (F.lit(100.0) - F.col("incomplete_pct")).alias("not_incomplete_pct"), "incomplete_pct"
    ).orderBy("vehicle_type")


def value_histogram_by_vehicle(rides: DataFrame, width: float = 100.0, top: float = 2000.0) -> DataFrame:
    """Histogram of booking value per vehicle type in fixed-width bins; values from ``top`` up share one bin."""
    v = F.col("booking_value")
    bin_low = F.when(v >= F.lit(top), F.lit(top)).otherwise(F.lit(width) * F.floor(v / F.lit(width)))
    return (
        rides.where(not_null("vehicle_type", "booking_value"))
        .groupBy("vehicle_type", bin_low.cast("double").alias("bin_low"))
        .agg(F.count(F.lit(1)).alias("rides"))
        .orderBy("vehicle_type", "bin_low")
    )


def rating_correlation_by_vehicle(rides: DataFrame) -> DataFrame:
    """Pearson correlation of customer and driver rating per vehicle type.

    NULL when fewer than two pairs or when either rating does not vary.
    """
    pairs = rides.where(not_null("vehicle_type", "customer_rating", "driver_rating"))
    agg = pairs.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("customer_rating", "driver_rating").alias("_r"),
        F.var_samp("customer_rating").alias("_vx"),
        F.var_samp("driver_rating").alias("_vy"),
    )
    valid = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0) & ~F.isnan(F.col("_r"))
    return agg.select("vehicle_type", "n", F.when(valid, F.col("_r")).alias("correlation")).orderBy("vehicle_type")


def rating_matrix(rides: DataFrame) -> DataFrame:
    """Dense cross-table of customer rating against driver rating."""
    rated = rides.where(not_null("customer_rating", "driver_rating"))
    return crosstab(rated, "customer_rating", "driver_rating").orderBy("customer_rating", "driver_rating")


def value_by_payment_method(rides: DataFrame) -> DataFrame:
    """Booking value summary (n, mean, quartiles) per payment method."""
    return quantiles(rides, "payment_method", "booking_value", QUARTILES, with_mean=True).select(
        "payment_method", "n", "mean", "q1", "median", "q3"
    ).orderBy("payment_method")


def measure_outlier_summary(rides: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Whole-table box fences and outlier counts for each numeric measure.

    The measures are stacked into (measure, value) pairs so one scan and one
    box computation serve all of them.
    """
    ms = measures or MEASURES
    stacked = rides.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in ms]))
    )
    wv = weighted_values(stacked, ["measure"], "value")
    return box_from_weighted(wv, ["measure"], "value", fences=True).select(
        "measure", *BOX_COLUMNS, "low_fence", "high_fence"
    ).orderBy("measure")


def outlier_rows(rides: DataFrame) -> DataFrame:
    """Bookings whose value or arrival time lies beyond its vehicle type's box-plot fences.

    One row per input row and measure; repeated input rows give repeated rows.
    """
    parts = []
    for measure in ("booking_value", "avg_ctat"):
        box = box_stats(rides, "vehicle_type", measure, fences=True)
        rows = box_outliers(rides, box, "vehicle_type", measure)
        parts.append(
            rows.select(
                F.lit(measure).alias("measure"),
                "vehicle_type",
                "booking_id",
                F.col(measure).alias("value"),
                "low_fence",
                "high_fence",
            )
        )
    return parts[0].unionByName(parts[1])


def customer_rating_by_driver_rating_share(rides: DataFrame) -> DataFrame:
    """How customers rate the drivers of each rating; each driver rating sums to 100."""
    shares = share_within(rating_matrix(rides), "driver_rating")
    return shares.select("driver_rating", "customer_rating", "pct").orderBy("driver_rating", "customer_rating")


def measure_correlations(rides: DataFrame) -> DataFrame:
    """Pearson correlation of every two booking measures over the rows that have both.

    NULL when fewer than two rows have both or when either measure does not vary
    there. All pairs come from one aggregate over one scan.
    """
    aggs, pairs = [], []
    for i, (a, b) in enumerate(combinations(CORRELATED_MEASURES, 2)):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), F.corr(a, b).alias(f"r{i}")]
        varies = F.lit(True)
        for side, measure in enumerate((a, b)):
            shared = F.when(both, F.col(measure))
            aggs += [F.min(shared).alias(f"lo{i}_{side}"), F.max(shared).alias(f"hi{i}_{side}")]
            varies = varies & (F.col(f"lo{i}_{side}") < F.col(f"hi{i}_{side}"))
        r = F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"r{i}"))))
        pairs.append(
            F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), F.col(f"n{i}").alias("n"), r.alias("correlation"))
        )
    return rides.agg(*aggs).select(F.inline(F.array(*pairs)))


def ride_kpi_cube(rides: DataFrame) -> DataFrame:
    """Demand, cancellations, value, arrival time and customers for every combination of the dashboard's dimensions.

    A NULL dimension means all its values; rows that lack a value are left out of
    the combinations with that dimension. Bookings are first summed per full
    combination, so the subtotals are built from those few cells. Cells have numbers,
    and a customer's cells are collected and sent on once each, so that distinct
    customers are counted without holding pairs of customer and cell.
    """
    narrow = stored(
        rides.select("hour", "day_order", "vehicle_type", "pickup_location", "customer_id", "cancelled_flag", "booking_value", "avg_ctat"), "cube-rides"
    )
    finest = stored(
        narrow.groupBy("hour", "day_order", "vehicle_type", "pickup_location").agg(
            F.count(F.lit(1)).alias("_rides"),
            F.sum("cancelled_flag").alias("_cancelled"),
            F.sum("booking_value").alias("_value"),
            F.count("booking_value").alias("_values"),
            F.sum("avg_ctat").alias("_ctat"),
            F.count("avg_ctat").alias("_ctats"),
        ),
        "cube-cells",
    )
    texts = finest.select(F.explode(F.array("vehicle_type", "pickup_location")).alias("text")).where("text is not null").distinct()
    labels = broadcast_up_to(100_000, numbered(texts, F.col("text"), name="number"))

    def coded(df: DataFrame) -> DataFrame:
        """The rows with each dimension as a number from 1, 0 where it is missing."""
        for text in ("vehicle_type", "pickup_location"):
            df = df.join(labels.select(F.col("text").alias(text), F.col("number").alias(f"_{text}")), text, "left")
        numbers = {"_hour": F.col("hour") + 1, "_day_of_week": F.col("day_order"), "_vehicle_type": F.col("_vehicle_type"), "_pickup_location": F.col("_pickup_location")}
        return df.withColumns({name: F.coalesce(number, F.lit(0)).cast("long") for name, number in numbers.items()})

    def cell(part: Callable[[str], Column]) -> Column:
        return reduce(Column.bitwiseOR, [F.shiftleft(part(d), shift) for d, (shift, _) in CUBE_BITS.items()])

    every = {d: (1 << bits) - 1 for d, (_, bits) in CUBE_BITS.items()}
    totals = [sum(every[d] << CUBE_BITS[d][0] for d in left_out) for n in range(len(CUBE_BITS) + 1) for left_out in combinations(CUBE_BITS, n)]
    booked = coded(narrow.where("customer_id is not null")).groupBy("customer_id").agg(F.collect_set(cell(lambda d: F.col(f"_{d}"))).alias("_cells"))

    def subtotals(total: int) -> Column:
        return F.transform("_cells", lambda c: c.bitwiseOR(F.lit(total).cast("long")))

    visited = F.array_distinct(F.flatten(F.array(*[subtotals(total) for total in totals])))
    customers = booked.select(F.explode(visited).alias("_cell")).groupBy("_cell").agg(F.count(F.lit(1)).alias("customers"))
    cells = coded(finest).cube(*[f"_{d}" for d in CUBE_BITS]).agg(
        F.sum("_rides").alias("rides"),
        (F.sum("_cancelled") * F.lit(100.0) / F.sum("_rides")).alias("cancel_rate_pct"),
        F.sum("_value").alias("total_value"),
        F.try_divide(F.sum("_value"), F.sum("_values")).alias("avg_value"),
        F.try_divide(F.sum("_ctat"), F.sum("_ctats")).alias("avg_ctat"),
    )
    known = [F.coalesce(F.col(f"_{d}") > 0, F.lit(True)) for d in CUBE_BITS]
    cells = cells.where(reduce(Column.__and__, known) & F.col("rides").isNotNull())
    cells = cells.withColumn("_cell", cell(lambda d: F.coalesce(f"_{d}", F.lit(every[d]).cast("long")))).join(customers, "_cell", "left")
    for text in ("vehicle_type", "pickup_location"):
        cells = cells.join(labels.select(F.col("text").alias(text), F.col("number").alias(f"_{text}")), f"_{text}", "left")
    return cells.select(
        (F.col("_hour") - 1).cast("int").alias("hour"), weekday_name(F.col("_day_of_week").cast("int")).alias("day_of_week"), "vehicle_type", "pickup_location",
        "rides", "cancel_rate_pct", "total_value", "avg_value", "avg_ctat", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
    )


# Reference SQL (DuckDB) stating each result over the stored tables.

_DENSE_SHARE_SQL = "WITH" + RIDES_CTE_SQL + """,
_t AS (SELECT {a}, {b} FROM rides WHERE {a} IS NOT NULL AND {b} IS NOT NULL {extra}),
_c AS (SELECT {a}, {b}, count(*) AS n FROM _t GROUP BY ALL),
_d AS (SELECT x.{a}, y.{b}, COALESCE(_c.n, 0) AS n
       FROM (SELECT DISTINCT {a} FROM _t) x CROSS JOIN (SELECT DISTINCT {b} FROM _t) y
       LEFT JOIN _c ON _c.{a} = x.{a} AND _c.{b} = y.{b})
SELECT {out}, 100.0::DOUBLE * n / sum(n) OVER (PARTITION BY {within}) AS pct FROM _d
"""

STATUS_SHARE_BY_VEHICLE_SQL = (
    _DENSE_SHARE_SQL.replace("{a}", "booking_status").replace("{b}", "vehicle_type").replace("{extra}", "")
    .replace("{out}", "booking_status, vehicle_type").replace("{within}", "vehicle_type")
)

INCOMPLETE_REASON_SHARE_SQL = (
    _DENSE_SHARE_SQL.replace("{a}", "vehicle_type").replace("{b}", "incomplete_rides_reason")
    .replace("{extra}", "AND booking_status IS DISTINCT FROM 'Completed'")
    .replace("{out}", "vehicle_type, incomplete_rides_reason").replace("{within}", "vehicle_type")
)

DISTANCE_VIOLIN_BY_VEHICLE_SQL = "WITH" + RIDES_CTE_SQL + """,
_g AS (SELECT vehicle_type AS k, ride_distance AS x FROM rides
       WHERE vehicle_type IS NOT NULL AND ride_distance IS NOT NULL),
_s AS (SELECT k, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx,
              quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
       FROM _g GROUP BY k),
_h AS (SELECT *, sd * pow(n, -0.2) AS h FROM _s),
_grid AS (SELECT _h.*, i AS grid_index, mn - 2.0 * h + i * (mx - mn + 4.0 * h) / 99.0 AS p
          FROM _h, range(100) AS r(i) WHERE n >= 2 AND sd > 0),
_dens AS (SELECT _grid.k, grid_index, p,
                 sum(exp(-((p - x) / h) * ((p - x) / h) / 2.0)) / (n * h * sqrt(2.0 * pi())) AS density
          FROM _grid JOIN _g ON _grid.k = _g.k GROUP BY _grid.k, grid_index, p, n, h)
SELECT _dens.k AS vehicle_type, CAST(grid_index AS INTEGER) AS grid_index, p AS ride_distance, density,
       q1, median, q3
FROM _dens JOIN _h ON _dens.k = _h.k
UNION ALL
SELECT k, 0, mn, NULL, q1, median, q3 FROM _h WHERE NOT (n >= 2 AND sd > 0)
"""

CTAT_BOX_BY_VEHICLE_SQL = "WITH" + RIDES_CTE_SQL + "," + box_sql("rides", "vehicle_type", "avg_ctat", "vehicle_type")

VALUE_BOX_BY_VEHICLE_SQL = (
    "WITH" + RIDES_CTE_SQL + "," + box_sql("rides", "vehicle_type", "booking_value", "vehicle_type")
)

VALUE_BOX_BY_STATUS_SQL = (
    "WITH" + RIDES_CTE_SQL + "," + box_sql("rides", "booking_status", "booking_value", "booking_status")
)

DISTANCE_BOX_BY_STATUS_SQL = (
    "WITH" + RIDES_CTE_SQL + "," + box_sql("rides", "booking_status", "ride_distance", "booking_status")
)

INCOMPLETE_RATE_BY_VEHICLE_SQL = "WITH" + RIDES_CTE_SQL + """,
_r AS (SELECT vehicle_type, 100.0::DOUBLE * count(*) FILTER (WHERE incomplete_flag <> 0) / count(*) AS p
       FROM rides WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type)
SELECT vehicle_type, 100.0 - p AS not_incomplete_pct, p AS incomplete_pct FROM _r
"""

VALUE_HISTOGRAM_BY_VEHICLE_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT vehicle_type,
       CAST(CASE WHEN booking_value >= 2000 THEN 2000 ELSE 100 * floor(booking_value / 100) END AS DOUBLE) AS bin_low,
       count(*) AS rides
FROM rides WHERE vehicle_type IS NOT NULL AND booking_value IS NOT NULL GROUP BY ALL
"""

RATING_CORRELATION_BY_VEHICLE_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT vehicle_type, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(customer_rating) > 0 AND var_samp(driver_rating) > 0
            THEN corr(customer_rating, driver_rating) END AS correlation
FROM rides
WHERE vehicle_type IS NOT NULL AND customer_rating IS NOT NULL AND driver_rating IS NOT NULL
GROUP BY vehicle_type
"""

RATING_MATRIX_SQL = "WITH" + RIDES_CTE_SQL + """,
_t AS (SELECT customer_rating, driver_rating FROM rides
       WHERE customer_rating IS NOT NULL AND driver_rating IS NOT NULL),
_c AS (SELECT customer_rating, driver_rating, count(*) AS n FROM _t GROUP BY ALL)
SELECT x.customer_rating, y.driver_rating, CAST(COALESCE(_c.n, 0) AS BIGINT) AS rides
FROM (SELECT DISTINCT customer_rating FROM _t) x CROSS JOIN (SELECT DISTINCT driver_rating FROM _t) y
LEFT JOIN _c ON _c.customer_rating = x.customer_rating AND _c.driver_rating = y.driver_rating
"""

VALUE_BY_PAYMENT_METHOD_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT payment_method, count(*) AS n, avg(booking_value) AS mean, quantile_cont(booking_value, 0.25) AS q1,
       quantile_cont(booking_value, 0.5) AS median, quantile_cont(booking_value, 0.75) AS q3
FROM rides WHERE payment_method IS NOT NULL AND booking_value IS NOT NULL GROUP BY payment_method
"""

MEASURE_OUTLIER_SUMMARY_SQL = "WITH" + RIDES_CTE_SQL + """,
_m AS (SELECT 'avg_ctat' AS measure, avg_ctat AS value FROM rides
       UNION ALL SELECT 'booking_value', booking_value FROM rides
       UNION ALL SELECT 'ride_distance', ride_distance FROM rides),""" + box_sql(
    "_m", "measure", "value", "measure", fences=True
)

OUTLIER_ROWS_SQL = "WITH" + RIDES_CTE_SQL + """,
_m AS (SELECT 'booking_value' AS measure, vehicle_type, booking_id, booking_value AS value FROM rides
       UNION ALL SELECT 'avg_ctat', vehicle_type, booking_id, avg_ctat FROM rides),
_m2 AS (SELECT * FROM _m WHERE vehicle_type IS NOT NULL AND value IS NOT NULL),
_f AS (SELECT measure, vehicle_type, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
       FROM _m2 GROUP BY ALL)
SELECT _m2.measure, _m2.vehicle_type, booking_id, value,
       q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM _m2 JOIN _f ON _m2.measure = _f.measure AND _m2.vehicle_type = _f.vehicle_type
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""

CUSTOMER_RATING_BY_DRIVER_RATING_SHARE_SQL = f"""
SELECT driver_rating, customer_rating, 100.0::DOUBLE * rides / sum(rides) OVER (PARTITION BY driver_rating) AS pct
FROM ({RATING_MATRIX_SQL})
"""

MEASURE_CORRELATIONS_SQL = "WITH" + RIDES_CTE_SQL + " UNION ALL ".join(
    f"""
SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n,
       CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM rides WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(CORRELATED_MEASURES, 2)
)

RIDE_KPI_CUBE_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT hour, day_of_week, vehicle_type, pickup_location, count(*) AS rides,
       100.0::DOUBLE * sum(cancelled_flag) / count(*) AS cancel_rate_pct, sum(booking_value) AS total_value,
       avg(booking_value) AS avg_value, avg(avg_ctat) AS avg_ctat, count(DISTINCT customer_id) AS customers
FROM rides GROUP BY CUBE (hour, day_of_week, vehicle_type, pickup_location)
HAVING (grouping(hour) = 1 OR hour IS NOT NULL) AND (grouping(day_of_week) = 1 OR day_of_week IS NOT NULL)
   AND (grouping(vehicle_type) = 1 OR vehicle_type IS NOT NULL)
   AND (grouping(pickup_location) = 1 OR pickup_location IS NOT NULL)
"""
