"""Report writers: the data-quality reports and the full set of ride analyses, in one run each.

Both read the raw table once into a compact intermediate (distinct rows with
copy counts, or the prepared rides table) written below the output folder,
and compute every report from it. Outputs are Parquet folders, one per
report, so a lost executor only costs recomputing its partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import profile
from ridelens.plans import customers, hourly, vehicles
from ridelens.plans.rides import prepare


def write_data_quality_report(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the missing-values, repeated-values and duplicate-rows reports of ``raw``.

    The table is reduced once to its distinct rows with copy counts (only
    rows that share a hash are grouped), written below ``out_dir``, and the
    three reports are computed from that smaller table, each row weighted by
    its copies.
    """
    base = out_dir.rstrip("/")
    copies_path = f"{base}/distinct_rows"
    profile.row_copies(raw).write.mode("overwrite").parquet(copies_path)
    copies = raw.sparkSession.read.parquet(copies_path)
    missing = profile.missing_profile(copies, weight="_copies")
    repeated = profile.repeated_profile(copies, weight="_copies")
    duplicates = profile.duplicates_from_copies(copies)
    paths = {
        "missing_profile": f"{base}/missing_profile",
        "repeated_profile": f"{base}/repeated_profile",
        "duplicate_summary": f"{base}/duplicate_summary",
    }
    missing.write.mode("overwrite").parquet(paths["missing_profile"])
    repeated.write.mode("overwrite").parquet(paths["repeated_profile"])
    duplicates.write.mode("overwrite").parquet(paths["duplicate_summary"])
    return paths


def read_data_quality_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The written reports as one table: one row per column with the table-wide duplicate counts."""
    missing = spark.read.parquet(paths["missing_profile"])
    repeated = spark.read.parquet(paths["repeated_profile"])
    dup = spark.read.parquet(paths["duplicate_summary"])
    return (
        missing.join(repeated, on="column_name")
        .withColumns(
            {
                "total_rows": dup.select("total_rows").scalar(),
                "duplicated_rows": dup.select("duplicated_rows").scalar(),
            }
        )
        .select(
            "column_name",
            "total",
            "null_count",
            "pct_missing",
            "distinct_values",
            "repeated_values",
            "pct_repeated",
            "total_rows",
            "duplicated_rows",
        )
        .orderBy(F.col("pct_missing").desc_nulls_last(), "column_name")
    )


# The analyses of the full ride report: output name and the plan computing it from prepared rides.
RIDE_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "rides_per_hour": hourly.rides_per_hour,
    "avg_value_per_hour": hourly.avg_value_per_hour,
    "rides_by_hour_vehicle": hourly.rides_by_hour_vehicle,
    "avg_ctat_per_hour": hourly.avg_ctat_per_hour,
    "ctat_box_by_hour": hourly.ctat_box_by_hour,
    "top_pickups_by_hour": hourly.top_pickups_by_hour,
    "top_drops_by_hour": hourly.top_drops_by_hour,
    "rides_by_weekday_hour": hourly.rides_by_weekday_hour,
    "rides_by_hour_status": hourly.rides_by_hour_status,
    "hour_status_matrix": hourly.hour_status_matrix,
    "cancel_rate_by_hour": hourly.cancel_rate_by_hour,
    "status_share_by_vehicle": vehicles.status_share_by_vehicle,
    "top_customers": customers.top_customers,
    "distance_violin_by_vehicle": vehicles.distance_violin_by_vehicle,
    "ctat_box_by_vehicle": vehicles.ctat_box_by_vehicle,
    "value_box_by_vehicle": vehicles.value_box_by_vehicle,
    "incomplete_reason_share": vehicles.incomplete_reason_share,
    "incomplete_rate_by_vehicle": vehicles.incomplete_rate_by_vehicle,
}


def write_ride_report(raw: DataFrame, out_dir: str) -> DataFrame:
    """Load, prepare and write every analysis of the ride report as a chart-ready table.

    The prepared rides are written once as Parquet and every analysis reads
    its columns from there; the three data-quality reports read the raw
    table. Returns an index of the written tables with their row counts.
    """
    spark = raw.sparkSession
    base = out_dir.rstrip("/")
    prepared_path = f"{base}/prepared_rides"
    prepare(raw).write.mode("overwrite").parquet(prepared_path)
    rides = spark.read.parquet(prepared_path)
    paths = write_data_quality_report(raw, f"{base}/quality")
    written = list(paths.items())
    for name, plan in RIDE_ANALYSES.items():
        path = f"{base}/{name}"
        plan(rides).write.mode("overwrite").parquet(path)
        written.append((name, path))
    index = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(index, "analysis string, path string, rows bigint")

