"""Streaming analyses over booking rows as they land.

The source is a folder of Parquet files that receives booking rows in
``loaded_at`` order; the file source discovers new files and the checkpoint
records which ones each micro-batch read, so a stopped query resumes where
it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.plans.daily import ON_TIME_HOURS
from ridelens.plans.rides import prepare
from ridelens.streaming.sinks import epoch_writer, latest_per_key, read_epochs, start_update_query


def booking_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Booking rows read as a stream from a landing folder of Parquet files, oldest files first.

    A micro-batch takes ``files_per_batch`` files at most, or all that have landed.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Running bookings and non-completed bookings per hour of day (stateful aggregation)."""
    rides = prepare(stream).where(F.col("hour").isNotNull())
    return rides.groupBy("hour").agg(
        F.count(F.lit(1)).alias("rides"), F.sum("cancelled_flag").cast("long").alias("not_completed")
    )


HOURLY_SCHEMA = "hour int, rides bigint, not_completed bigint"


def run_hourly_counts(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Process everything available now and stop; rerun to pick up new files."""
    start_update_query(hourly_counts(stream), table_dir, checkpoint_dir).awaitTermination()


def current_hourly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    epochs = read_epochs(spark, table_dir, HOURLY_SCHEMA)
    return latest_per_key(epochs, ["hour"], ["rides", "not_completed"])


def stream_rides_per_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bookings per hour from the result table of :func:`run_hourly_counts`."""
    return current_hourly_counts(spark, table_dir).select("hour", "rides").orderBy("hour")


def stream_cancel_rate_by_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share not completed per hour from the result table of :func:`run_hourly_counts`."""
    return (
        current_hourly_counts(spark, table_dir)
        .select("hour", (F.col("not_completed") * F.lit(100.0) / F.col("rides")).alias("cancel_rate_pct"))
        .orderBy("hour")
    )


def daily_on_time_counts(stream: DataFrame) -> DataFrame:
    """Running on-time and late bookings per booking date.

    A row is on time when it lands at most two days after its booking time;
    whether a row is late depends on that row only, so the counts do not
    depend on batch boundaries. Rows without a booking time are ignored.
    """
    rides = prepare(stream).where(F.col("booking_ts").isNotNull())
    deadline = F.col("booking_ts") + F.make_dt_interval(F.lit(0), F.lit(ON_TIME_HOURS))
    on_time = F.col("loaded_at") <= deadline
    return rides.groupBy("ride_date").agg(
        F.count_if(on_time).alias("rides"),
        F.count_if(~on_time).alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


DAILY_SCHEMA = "ride_date date, rides bigint, late_rows bigint, last_loaded_at timestamp_ntz"


def _closed_table(table_dir: str) -> str:
    return table_dir.rstrip("/") + "_closed"


def run_daily_on_time_counts(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Keep the counts per date up to date, and append each date to a table of closed dates once."""
    write_counts, write_closed = epoch_writer(table_dir), epoch_writer(_closed_table(table_dir))

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_counts(batch, epoch_id)
        spark = batch.sparkSession
        earlier = closed_daily_rides(spark, table_dir).where(F.col("epoch") < epoch_id)
        write_closed(_past_cutoff(spark, table_dir).join(earlier, "ride_date", "left_anti"), epoch_id)

    start_update_query(daily_on_time_counts(stream), table_dir, checkpoint_dir, write=write).awaitTermination()


def _daily_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    epochs = read_epochs(spark, table_dir, DAILY_SCHEMA)
    return latest_per_key(epochs, ["ride_date"], ["rides", "late_rows", "last_loaded_at"])


def stream_daily_rides_late_cutoff(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bookings per date that landed within two days, and the late ones, from the result table."""
    return _daily_counts(spark, table_dir).select("ride_date", "rides", "late_rows").orderBy("ride_date")


def _past_cutoff(spark: SparkSession, table_dir: str) -> DataFrame:
    """The dates whose allowed lateness has passed, with their final on-time counts.

    Rows land in ``loaded_at`` order, so the latest landing time seen is the
    stream's clock. A date closes when that clock passes the end of the date
    plus the allowed lateness: no later row can still count as on time, so
    ``rides`` is final; rows landing afterwards only add to ``late_rows``.
    """
    counts = _daily_counts(spark, table_dir)
    clock = counts.agg(F.max("last_loaded_at")).scalar()
    closes = F.col("ride_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(1), F.lit(ON_TIME_HOURS))
    return counts.where(closes < clock).select("ride_date", "rides")


def closed_daily_rides(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final on-time bookings of each closed date, with the micro-batch (``epoch``) that closed it.

    Each date occurs once, from the first micro-batch after its allowed lateness has passed.
    """
    return read_epochs(spark, _closed_table(table_dir), "ride_date date, rides bigint")


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Each booking_id once: the row with its smallest ``loaded_at``, kept in restartable state.

    The state holds the first row of each id and the time of the micro-batch that
    brought it. Only ids whose first micro-batch is the current one are passed on, so
    later arrivals are dropped, however late. A batch that runs again after a
    failure keeps its time and passes on the same ids.
    """
    firsts = (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy("booking_id")
        .agg(F.min_by(F.struct(*stream.columns), "loaded_at").alias("_row"), F.min("_batch").alias("_first_batch"))
    )
    return firsts.where(F.col("_first_batch") == F.current_timestamp()).select("_row.*")


def run_first_arrivals(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Append each micro-batch's first arrivals to the table as its own ``epoch``, exactly once."""
    start_update_query(first_arrivals(stream), table_dir, checkpoint_dir).awaitTermination()
