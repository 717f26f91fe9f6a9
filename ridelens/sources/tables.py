"""Access to the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RIDE_BOOKINGS = "ride_bookings"
BOOKING_CHANGES = "booking_changes"
BOOKING_CSV_LINES = "booking_csv_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def ride_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RIDE_BOOKINGS)


def booking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BOOKING_CHANGES)


def booking_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BOOKING_CSV_LINES)
