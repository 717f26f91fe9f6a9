"""Physical plans: built-in operators only, pruned scans and no single-partition funnels."""

import pytest

from ridelens import jobs

QUERIES = [
    "cancel_rate_by_hour",
    "rides_per_hour",
    "ctat_box_by_hour",
    "top_pickups_by_hour",
    "hour_status_matrix",
    "status_share_by_vehicle",
    "distance_violin_by_vehicle",
    "value_box_by_vehicle",
    "incomplete_reason_share",
    "customer_summary",
    "customer_ride_gaps",
    "daily_rides_moving_avg",
    "daily_demand_anomalies",
    "validate_bookings",
    "apply_booking_changes",
    "load_csv_exports",
    "repeated_profile",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.cancel_rate_by_hour(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<time_text:string,booking_status:string>" in scan


def test_top_list_is_broadcast(spark, sf001):
    plan = _plan(jobs.top_pickups_by_hour(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("name", ["cancel_rate_by_hour", "customer_summary", "value_box_by_vehicle", "duplicate_summary"])
def test_partial_aggregation_before_shuffle(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "partial_" in plan


# Jobs that train models or write reports run Spark jobs when called; the rest build plans lazily.
EAGER = {
    "cancellation_risk_model",
    "booking_value_model",
    "daily_demand_forecast",
    "data_quality_report",
    "ride_analytics_report",
}


def _lazy_jobs():
    import inspect

    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in EAGER
    )


@pytest.mark.parametrize("name", _lazy_jobs())
def test_no_cross_join_or_python(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "Join Cross"):
        assert node not in plan, node


@pytest.mark.parametrize("name", ["outlier_rows", "box_outliers", "approx_value_box_by_vehicle"])
def test_rows_meet_their_fences_without_a_shuffle(spark, sf001, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = _plan(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_cube_builds_subtotals_from_cells_and_not_from_bookings(spark, sf001):
    expanded = [line for line in _plan(jobs.ride_kpi_cube(spark, sf001)).splitlines() if " Expand " in line]
    assert expanded and not any("customer_id" in line for line in expanded)


@pytest.mark.parametrize("name", ["distinct_counts", "repeated_profile"])
def test_distinct_values_are_grouped_one_column_at_a_time(spark, sf001, name):
    assert "Generate" not in _plan(getattr(jobs, name)(spark, sf001))


@pytest.mark.parametrize("name", ["duplicate_row_count", "duplicate_summary", "validate_bookings"])
def test_only_rows_that_share_a_hash_are_grouped_whole(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "LeftAnti" in plan and "LeftSemi" in plan
