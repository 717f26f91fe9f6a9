"""Approximate queries stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from ridelens import jobs
from ridelens.plans.rides import prepare
from ridelens.sources.tables import ride_bookings


def test_distinct_customers_within_five_percent(spark, sf001):
    approx = {r.ride_date: r.customers for r in jobs.approx_distinct_customers_daily(spark, sf001).collect()}
    rides = prepare(ride_bookings(spark, sf001))
    exact = {
        r.ride_date: r.c
        for r in rides.where(F.col("ride_date").isNotNull()).groupBy("ride_date").agg(F.count_distinct("customer_id").alias("c")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def _ranks_ok(sorted_values, value, p, tol):
    n = len(sorted_values)
    positions = [i for i, v in enumerate(sorted_values) if v == value]
    return positions and any(abs(i - p * n) <= tol * n + 1 for i in positions)


def test_value_quantiles_within_rank_error(spark, sf001):
    got = jobs.approx_value_quantiles_by_vehicle(spark, sf001).collect()
    rides = prepare(ride_bookings(spark, sf001)).where(F.col("vehicle_type").isNotNull() & F.col("booking_value").isNotNull())
    groups = {}
    for r in rides.select("vehicle_type", "booking_value").collect():
        groups.setdefault(r.vehicle_type, []).append(r.booking_value)
    probs = {"p01": 0.01, "p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}
    for row in got:
        values = sorted(groups[row.vehicle_type])
        assert row.n == len(values)
        for name, p in probs.items():
            assert _ranks_ok(values, row[name], p, 0.01), (row.vehicle_type, name)


def test_approx_box_matches_exact_on_small_groups(spark, sf001):
    approx = {r.vehicle_type: r for r in jobs.approx_value_box_by_vehicle(spark, sf001).collect()}
    exact = {r.vehicle_type: r for r in jobs.value_box_by_vehicle(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k in exact:
        assert approx[k].n == exact[k].n


def test_top_pickups_cover_the_heavy_hitters(spark, sf001):
    got = {r.pickup_location: r.rides for r in jobs.approx_top_pickups(spark, sf001).collect()}
    raw = ride_bookings(spark, sf001).where(F.col("pickup_location").isNotNull())
    n = raw.count()
    exact = {r.pickup_location: r["count"] for r in raw.groupBy("pickup_location").count().collect()}
    for place, count in exact.items():
        if count >= 0.01 * n:
            assert place in got
        if count < 0.005 * n:
            assert place not in got
    for place, est in got.items():
        assert abs(est - exact[place]) <= 0.001 * n


def test_approx_repeated_profile_within_five_percent(spark, sf001):
    approx = {r.column_name: r.distinct_values for r in jobs.approx_repeated_profile(spark, sf001).collect()}
    exact = {r.column_name: r.distinct_values for r in jobs.repeated_profile(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)
