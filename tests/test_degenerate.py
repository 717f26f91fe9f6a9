"""Edge cases: empty tables, all-NULL columns, NaN, ties, constant groups and odd column names."""

import math

from pyspark.sql import functions as F

from helpers import rows
from ridelens.operators import distribution as dist
from ridelens.operators import grouping as grp
from ridelens.operators import profile
from ridelens.plans import vehicles
from ridelens.plans.rides import prepare


def test_empty_table_profiles(spark):
    empty = spark.createDataFrame([], "a string, `b c` double")
    missing = rows(profile.missing_profile(empty))
    assert missing == [("a", 0, 0, None), ("b c", 0, 0, None)]
    repeated = rows(profile.repeated_profile(empty))
    assert repeated == [("a", 0, 0, None), ("b c", 0, 0, None)]
    assert rows(profile.duplicate_summary(empty)) == [(0, 0)]


def test_all_null_column_and_nan(spark):
    df = spark.createDataFrame(
        [(None, 1.0), (None, float("nan")), (None, 1.0), (None, None)], "a string, x double"
    )
    missing = {r.column_name: (r.null_count, r.pct_missing) for r in profile.missing_profile(df).collect()}
    assert missing == {"a": (4, 100.0), "x": (2, 50.0)}
    repeated = {r.column_name: tuple(r)[1:] for r in profile.repeated_profile(df).collect()}
    assert repeated["a"] == (0, 0, None)
    assert repeated["x"] == (1, 1, 50.0)


def test_nan_is_skipped_by_means(spark):
    df = spark.createDataFrame([(8, 10.0), (8, float("nan")), (8, 20.0)], "hour int, booking_value double")
    rides = prepare(df)
    assert rows(grp.group_mean(rides, "hour", "booking_value", "m")) == [(8, 15.0)]


def test_half_to_even_rounding(spark):
    df = spark.createDataFrame([(None,)] + [("v",)] * 31, "a string")
    assert rows(profile.missing_profile(df)) == [("a", 32, 1, 3.12)]


def test_box_fences_hold_inside_the_box(spark):
    df = spark.createDataFrame([("g", v) for v in (0.0, 100.0, 100.0, 100.0)], "k string, v double")
    got = rows(dist.box_stats(df, "k", "v"))
    assert got == [("g", 4, 75.0, 100.0, 100.0, 75.0, 100.0, 1)]


def test_constant_group_has_flat_density(spark):
    df = spark.createDataFrame([("g", 3.0)] * 4 + [("h", 1.0), ("h", 2.0)], "k string, v double")
    got = dist.group_density(df, "k", "v").collect()
    g = [r for r in got if r.k == "g"]
    assert [(r.grid_index, r.v, r.density) for r in g] == [(0, 3.0, None)]
    h = sorted((r for r in got if r.k == "h"), key=lambda r: r.grid_index)
    assert len(h) == 100
    step = h[1].v - h[0].v
    area = sum(r.density for r in h) * step
    assert math.isclose(area, 1.0, rel_tol=0.05)


def test_incomplete_flag_all_null(spark):
    df = spark.createDataFrame([("Car", None), ("Car", None), ("Bike", None)], "vehicle_type string, incomplete_rides double")
    got = rows(vehicles.incomplete_rate_by_vehicle(prepare(df)))
    assert got == [("Bike", 100.0, 0.0), ("Car", 100.0, 0.0)]


def test_top_k_ties_break_by_value(spark):
    labels = [f"L{i:02d}" for i in range(12)]
    df = spark.createDataFrame([(x,) for x in reversed(labels)], "p string")
    got = [r.p for r in grp.top_values(df, "p", 10).collect()]
    assert got == labels[:10]


def test_profiles_keep_odd_column_names(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x")], "`Booking Value` int, `a.b` string")
    assert {r.column_name for r in profile.missing_profile(df).collect()} == {"Booking Value", "a.b"}
    assert {r.column_name for r in profile.repeated_profile(df).collect()} == {"Booking Value", "a.b"}
    assert rows(profile.duplicate_summary(df)) == [(2, 1)]


def test_null_keys_are_left_out(spark):
    df = spark.createDataFrame([(None, 1), ("a", 2), ("a", 3)], "k string, v int")
    assert rows(grp.group_size(df, "k")) == [("a", 2)]
    assert rows(grp.value_counts(df, "k")) == [("a", 2)]


def test_repartitioning_changes_nothing(spark, sf001):
    from ridelens.sources.tables import ride_bookings

    raw = ride_bookings(spark, sf001)
    a = rows(vehicles.value_box_by_vehicle(prepare(raw)))
    b = rows(vehicles.value_box_by_vehicle(prepare(raw.repartition(13, F.rand(seed=3)))))
    assert a == b


def test_quantiles_exact_for_a_hot_group_spanning_many_slices(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    # Made-up values: one group with thousands of distinct values and heavy repeats, one tiny group.
    hot = np.concatenate([rng.normal(50, 20, 6000).round(2), np.full(3000, 42.0), rng.exponential(5, 1000).round(3)])
    data = [("hot", float(v)) for v in hot] + [("cold", 1.0), ("cold", 3.0)]
    df = spark.createDataFrame(data, "k string, v double").repartition(7)
    # Without merging of small partitions the hot group spans many slices, as a far larger group would.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    probs = {"p01": 0.01, "q1": 0.25, "median": 0.5, "p99": 0.99}
    got = {r.k: r for r in dist.quantiles(df, "k", "v", probs).collect()}
    for name, p in (("p01", 1), ("q1", 25), ("median", 50), ("p99", 99)):
        assert math.isclose(got["hot"][name], float(np.percentile(hot, p)), rel_tol=1e-12, abs_tol=1e-9)
    assert got["hot"].n == len(hot)
    assert (got["cold"].q1, got["cold"].median) == (1.5, 2.0)
    box = {r.k: r for r in dist.box_stats(df, "k", "v").collect()}
    values = dist.weighted_values(df, "k", "v")
    sizes = [r["count"] for r in dist.in_slices(values, ["k"], "v").groupBy("_slice").count().collect()]
    spark.conf.unset(merging)
    assert len(sizes) > 4 and max(sizes) < 2 * sum(sizes) / len(sizes)
    q1, q3 = np.percentile(hot, [25, 75])
    fence_lo, fence_hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert box["hot"].outliers == int(((hot < fence_lo) | (hot > fence_hi)).sum())
    assert math.isclose(box["hot"].whisker_low, min(q1, hot[hot >= fence_lo].min()), rel_tol=1e-12)
    assert math.isclose(box["hot"].whisker_high, max(q3, hot[hot <= fence_hi].max()), rel_tol=1e-12)
