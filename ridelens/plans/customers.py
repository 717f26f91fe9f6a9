"""Customer analyses: most active customers, profiles, gaps, cohorts and value ranks.

One corporate customer can hold a large share of all bookings. Every
analysis here reduces rows per customer with partial aggregates (or to one
row per customer and date) before any step that keeps a customer's rows
together, so the hot customer never lands in one task with all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.grouping import not_null
from ridelens.operators.sequences import frequent_sequences
from ridelens.plans.daily import daily_counts
from ridelens.plans.rides import RIDES_CTE_SQL


def top_customers(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the most bookings of any status, ties by customer_id."""
    return (
        raw.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rides"))
        .orderBy(F.col("rides").desc(), F.col("customer_id").asc())
        .limit(k)
    )


def customer_summary(rides: DataFrame) -> DataFrame:
    """One profile row per customer: bookings, completions, cancel share, value and active period."""
    return (
        rides.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count_if(F.col("cancelled_flag") == 0).alias("completed_rides"),
            F.sum("booking_value").alias("total_value"),
            F.min("ride_date").alias("first_ride_date"),
            F.max("ride_date").alias("last_ride_date"),
            F.count_distinct("vehicle_type").alias("vehicle_types"),
        )
        .select(
            "customer_id",
            "rides",
            "completed_rides",
            ((F.col("rides") - F.col("completed_rides")) * F.lit(100.0) / F.col("rides")).alias("cancel_rate_pct"),
            "total_value",
            "first_ride_date",
            "last_ride_date",
            "vehicle_types",
        )
    )


def customer_ride_dates(rides: DataFrame) -> DataFrame:
    """Distinct (customer_id, ride_date) pairs: at most one row per customer and day."""
    return rides.where(not_null("customer_id", "ride_date")).select("customer_id", "ride_date").distinct()


def customer_ride_gaps(rides: DataFrame) -> DataFrame:
    """Days between a customer's consecutive distinct booking dates: count, mean, median, max.

    The window runs over distinct dates per customer, and the median over a
    customer's gaps, so both are bounded by the calendar span, not by the
    customer's number of bookings.
    """
    dates = customer_ride_dates(rides)
    w = Window.partitionBy("customer_id").orderBy("ride_date")
    gaps = dates.withColumn("gap", F.datediff(F.col("ride_date"), F.lag("ride_date").over(w))).where(
        F.col("gap").isNotNull()
    )
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg("gap").alias("mean_gap_days"),
        F.percentile(F.col("gap").cast("double"), 0.5).alias("median_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def customer_cohort_retention(rides: DataFrame) -> DataFrame:
    """Monthly cohorts by first booking month and the share still booking k months later."""
    months = (
        rides.where(not_null("customer_id", "ride_date"))
        .select("customer_id", F.trunc("ride_date", "month").alias("month"))
        .distinct()
    )
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(cohorts, on="customer_id").withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = active.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    return (
        counts.join(sizes, on="cohort_month")
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            (F.col("active_customers") * F.lit(100.0) / F.col("cohort_size")).alias("retention_pct"),
        )
        .orderBy("cohort_month", "month_offset")
    )


def customer_value_rank(raw: DataFrame, k: int = 20) -> DataFrame:
    """Customers ranked by the total value of their completed bookings, ranks up to k with ties.

    The k-th largest total is found with a distributed top-k; every customer at
    or above it has a rank of at most k. Ranks are then computed over the
    distinct totals of those customers, of which there are at most k. Totals are
    summed as decimals: they are compared for equality, and sums of doubles depend
    on the order in which partial sums meet.
    """
    values = (
        raw.where(
            F.col("customer_id").isNotNull()
            & (F.col("booking_status") == F.lit("Completed"))
            & F.col("booking_value").isNotNull()
            & ~F.isnan("booking_value")
        )
        .groupBy("customer_id")
        .agg(F.sum(F.col("booking_value").cast("decimal(28,8)")).alias("completed_value"))
    )
    cut = values.orderBy(F.col("completed_value").desc()).limit(k).agg(F.min("completed_value")).scalar()
    kept = values.where(F.col("completed_value") >= cut)
    per_value = kept.groupBy("completed_value").agg(F.count(F.lit(1)).alias("_ties"))
    higher = F.sum("_ties").over(
        Window.orderBy(F.col("completed_value").desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = per_value.select(
        "completed_value", (F.lit(1) + F.coalesce(higher, F.lit(0))).cast("int").alias("value_rank")
    )
    return (
        kept.join(F.broadcast(ranks), on="completed_value")
        .select("customer_id", F.col("completed_value").cast("double").alias("completed_value"), "value_rank")
        .orderBy("value_rank", "customer_id")
    )


def active_customers_rolling(rides: DataFrame) -> DataFrame:
    """Customers active in the last day, week and four weeks, for every calendar day.

    Each booking date covers the days until the customer's next one, at most 28, so
    a customer counts once a day and the days since the last booking say in which
    windows. Counting needs no distinct step after that.
    """
    dates = customer_ride_dates(rides)
    upcoming = F.lead("ride_date").over(Window.partitionBy("customer_id").orderBy("ride_date"))
    covered = F.least(F.lit(28), F.coalesce(F.datediff(upcoming, "ride_date"), F.lit(28)))
    active = (
        dates.select("ride_date", covered.alias("_days"))
        .select("ride_date", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)).alias("_since"))
        .groupBy(F.date_add("ride_date", F.col("_since")).alias("ride_date"))
        .agg(
            F.count_if(F.col("_since") < 1).alias("active_1d"),
            F.count_if(F.col("_since") < 7).alias("active_7d"),
            F.count(F.lit(1)).alias("active_28d"),
        )
    )
    days = daily_counts(rides).select("ride_date")
    return days.join(active, on="ride_date", how="left").fillna(0).orderBy("ride_date")


def spans_seeing(at: str, seconds: int, waits: int = 12) -> Column:
    """The spans of time from which the moment ``at`` is seen, its own first.

    A span lasts ``waits`` times ``seconds`` and also sees the first ``seconds`` of the next
    one, so every moment sees in its own span all that follows within ``seconds``.
    """
    span = F.floor(F.col(at) / F.lit(waits * seconds))
    return F.when(F.pmod(at, F.lit(waits * seconds)) < seconds, F.array(span, span - 1)).otherwise(F.array(span))


def rebooking_after_cancellation(rides: DataFrame, seconds: int = 3600) -> DataFrame:
    """How many failed bookings the customer replaces within an hour, per hour of the failed booking.

    Bookings of a customer within one second are reduced to their smallest and
    largest id, which tell whether a booking with another id follows. A window holds
    the seconds of one span and the start of the next, however many bookings a customer has.
    """
    timed = rides.where(not_null("customer_id", "booking_ts")).select(
        "customer_id", "booking_id", "hour", "cancelled_flag",
        F.unix_seconds(F.col("booking_ts").cast("timestamp")).alias("_at"),
    )
    done = F.when(F.col("cancelled_flag") == 0, F.col("booking_id"))
    ids = {"_any_lo": F.min("booking_id"), "_any_hi": F.max("booking_id"), "_done_lo": F.min(done), "_done_hi": F.max(done)}
    moments = timed.groupBy("customer_id", "_at").agg(*[c.alias(name) for name, c in ids.items()])
    spans = spans_seeing("_at", seconds)
    spread = moments.withColumn("_span", F.explode(spans))
    later = Window.partitionBy("customer_id", "_span").orderBy("_at").rangeBetween(1, seconds)
    following = spread.select(
        "customer_id", "_at", "_span",
        *[(F.min(name) if name.endswith("lo") else F.max(name)).over(later).alias(name) for name in ids],
    ).where(F.col("_span") == spans[0])
    own = F.col("booking_id")

    def replaced(kind: str) -> Column:
        return F.count_if((F.col(f"_{kind}_lo") != own) | (F.col(f"_{kind}_hi") != own))

    return (
        timed.where(F.col("cancelled_flag") == 1)
        .join(following, on=["customer_id", "_at"])
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("failed"), replaced("any").alias("rebooked"), replaced("done").alias("recovered"))
        .withColumn("lost_pct", (F.col("failed") - F.col("recovered")) * F.lit(100.0) / F.col("failed"))
        .orderBy("hour")
    )


def rebooking_outcomes(rides: DataFrame, seconds: int = 3600) -> DataFrame:
    """Every failed booking row with the first time its customer booked again within the hour.

    ``rebooked_at`` is the earliest later booking with another id, ``recovered_at`` the
    earliest completed one; each is NULL if there is none. A customer's bookings within one
    second are reduced to their smallest and largest id. If the next second holds nothing but
    the failed booking's own id, the answer is where the run of seconds with only that id
    ends, so each row looks at two places, however many bookings follow.
    """
    timed = rides.where(not_null("customer_id", "booking_ts")).select(
        "booking_id", "customer_id", "loaded_at", "booking_ts", "cancelled_flag",
        (F.unix_date("ride_date").cast("long") * 86400 + F.col("hour") * 3600 + F.col("minute") * 60 + F.col("second")).alias("_at"),
    )
    done = F.when(F.col("cancelled_flag") == 0, F.col("booking_id"))
    moments = timed.groupBy("customer_id", "_at").agg(
        F.min("booking_ts").alias("_ts"),
        F.min("booking_id").alias("_any_lo"), F.max("booking_id").alias("_any_hi"), F.min(done).alias("_done_lo"), F.max(done).alias("_done_hi"),
    )
    spans = spans_seeing("_at", seconds)
    spread = moments.withColumn("_span", F.explode(spans))
    keys = Window.partitionBy("customer_id", "_span")
    earlier = keys.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    later = keys.orderBy(F.col("_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    kinds = ("any", "done")

    def moment(kind: str, *more: Column) -> Column:
        only = F.when(F.col(f"_{kind}_lo") == F.col(f"_{kind}_hi"), F.col(f"_{kind}_lo"))
        return F.when(F.col(f"_{kind}_lo").isNotNull(), F.struct("_at", "_ts", only.alias("only"), *more))

    def run_start(kind: str) -> Column:
        same = F.col(f"_{kind}.only") == F.col(f"_{kind}_before.only")
        return F.when(~F.coalesce(same, F.lit(False)), F.col(f"_{kind}"))

    steps = spread.withColumns({f"_{k}": moment(k) for k in kinds})
    steps = steps.withColumns({f"_{k}_before": F.last(f"_{k}", ignorenulls=True).over(earlier) for k in kinds})
    steps = steps.withColumns({f"_{k}_run": F.last(run_start(k), ignorenulls=True).over(later) for k in kinds})
    steps = steps.withColumns({f"_{k}_next": F.last(moment(k, F.col(f"_{k}_run").alias("run")), ignorenulls=True).over(later) for k in kinds})
    following = steps.where(F.col("_span") == spans[0]).select("customer_id", "_at", *[f"_{k}_next" for k in kinds])

    def first_other(kind: str) -> Column:
        own = F.coalesce(F.col(f"_{kind}_next.only") == F.col("booking_id"), F.lit(False))
        at, ts = (F.when(own, F.col(f"_{kind}_next.run.{c}")).otherwise(F.col(f"_{kind}_next.{c}")) for c in ("_at", "_ts"))
        return F.when(at <= F.col("_at") + seconds, ts)

    return (
        timed.where(F.col("cancelled_flag") == 1)
        .join(following, on=["customer_id", "_at"])
        .select(
            "booking_id", "customer_id", "loaded_at", F.col("booking_ts").alias("booked_at"),
            first_other("any").alias("rebooked_at"), first_other("done").alias("recovered_at"),
        )
    )


def customer_route_patterns(rides: DataFrame) -> DataFrame:
    """Sequences of pickup places that at least 5 customers and 1 % of them book one after another."""
    found = frequent_sequences(rides, "customer_id", "pickup_location", "booking_ts")
    return found.select(F.col("items").alias("places"), F.col("actors").alias("customers"), "share_pct").orderBy(F.col("customers").desc(), "places")


# Reference SQL (DuckDB) stating each result over the stored tables.

TOP_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS rides FROM ride_bookings WHERE customer_id IS NOT NULL
GROUP BY customer_id ORDER BY rides DESC, customer_id LIMIT 20
"""

CUSTOMER_SUMMARY_SQL = "WITH" + RIDES_CTE_SQL + """
SELECT customer_id, count(*) AS rides, count(*) FILTER (WHERE cancelled_flag = 0) AS completed_rides,
       100.0::DOUBLE * (count(*) - count(*) FILTER (WHERE cancelled_flag = 0)) / count(*) AS cancel_rate_pct,
       sum(booking_value) AS total_value, min(ride_date) AS first_ride_date, max(ride_date) AS last_ride_date,
       count(DISTINCT vehicle_type) AS vehicle_types
FROM rides WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_RIDE_GAPS_SQL = "WITH" + RIDES_CTE_SQL + """,
_d AS (SELECT DISTINCT customer_id, ride_date FROM rides WHERE customer_id IS NOT NULL AND ride_date IS NOT NULL),
_g AS (SELECT customer_id, ride_date - lag(ride_date) OVER (PARTITION BY customer_id ORDER BY ride_date) AS gap
       FROM _d)
SELECT customer_id, count(*) AS gaps, avg(gap) AS mean_gap_days,
       CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS median_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM _g WHERE gap IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_COHORT_RETENTION_SQL = "WITH" + RIDES_CTE_SQL + """,
_m AS (SELECT DISTINCT customer_id, date_trunc('month', ride_date)::DATE AS month FROM rides
       WHERE customer_id IS NOT NULL AND ride_date IS NOT NULL),
_c AS (SELECT customer_id, min(month) AS cohort_month FROM _m GROUP BY customer_id),
_s AS (SELECT cohort_month, count(*) AS cohort_size FROM _c GROUP BY cohort_month),
_a AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset,
              count(*) AS active_customers
       FROM _m JOIN _c USING (customer_id) GROUP BY ALL)
SELECT cohort_month, month_offset, cohort_size, active_customers,
       100.0::DOUBLE * active_customers / cohort_size AS retention_pct
FROM _a JOIN _s USING (cohort_month)
"""

CUSTOMER_VALUE_RANK_SQL = "WITH" + RIDES_CTE_SQL + """,
_v AS (SELECT customer_id, sum(booking_value) AS completed_value FROM rides
       WHERE customer_id IS NOT NULL AND booking_status = 'Completed' AND booking_value IS NOT NULL
       GROUP BY customer_id),
_r AS (SELECT *, CAST(rank() OVER (ORDER BY completed_value DESC) AS INTEGER) AS value_rank FROM _v)
SELECT customer_id, completed_value, value_rank FROM _r WHERE value_rank <= 20
"""

ACTIVE_CUSTOMERS_ROLLING_SQL = "WITH" + RIDES_CTE_SQL + """,
_days AS (SELECT CAST(unnest(generate_series(min(ride_date), max(ride_date), INTERVAL 1 DAY)) AS DATE) AS d FROM rides),
_a AS (SELECT DISTINCT customer_id, ride_date FROM rides WHERE customer_id IS NOT NULL AND ride_date IS NOT NULL)
SELECT d AS ride_date, count(DISTINCT customer_id) FILTER (WHERE ride_date = d) AS active_1d,
       count(DISTINCT customer_id) FILTER (WHERE ride_date > d - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_28d
FROM _days LEFT JOIN _a ON ride_date <= d AND ride_date > d - 28 GROUP BY d
"""

REBOOKING_AFTER_CANCELLATION_SQL = "WITH" + RIDES_CTE_SQL + """,
_t AS (SELECT row_number() OVER () AS i, customer_id, booking_id, hour, cancelled_flag, booking_ts FROM rides
       WHERE customer_id IS NOT NULL AND booking_ts IS NOT NULL),
_f AS (SELECT f.i, any_value(f.hour) AS hour, count(r.i) > 0 AS rebooked,
              count(r.i) FILTER (WHERE r.cancelled_flag = 0) > 0 AS recovered
       FROM _t f LEFT JOIN _t r ON r.customer_id = f.customer_id AND r.booking_id <> f.booking_id
            AND r.booking_ts > f.booking_ts AND r.booking_ts <= f.booking_ts + INTERVAL 1 HOUR
       WHERE f.cancelled_flag = 1 GROUP BY f.i)
SELECT hour, count(*) AS failed, count(*) FILTER (WHERE rebooked) AS rebooked,
       count(*) FILTER (WHERE recovered) AS recovered,
       100.0::DOUBLE * count(*) FILTER (WHERE NOT recovered) / count(*) AS lost_pct
FROM _f GROUP BY hour
"""

REBOOKING_OUTCOMES_SQL = "WITH" + RIDES_CTE_SQL + """,
_t AS (SELECT row_number() OVER () AS i, booking_id, customer_id, loaded_at, booking_ts, cancelled_flag FROM rides
       WHERE customer_id IS NOT NULL AND booking_ts IS NOT NULL)
SELECT any_value(f.booking_id) AS booking_id, any_value(f.customer_id) AS customer_id, any_value(f.loaded_at) AS loaded_at,
       any_value(f.booking_ts) AS booked_at, min(r.booking_ts) AS rebooked_at,
       min(r.booking_ts) FILTER (WHERE r.cancelled_flag = 0) AS recovered_at
FROM _t f LEFT JOIN _t r ON r.customer_id = f.customer_id AND r.booking_id <> f.booking_id
     AND r.booking_ts > f.booking_ts AND r.booking_ts <= f.booking_ts + INTERVAL 1 HOUR
WHERE f.cancelled_flag = 1 GROUP BY f.i
"""
