"""What became of failed bookings, told while booking rows stream in.

Each micro-batch adds its rows to a landed table, split by booking date, and works out
again the hours of those customers that it touches. A row that lands late, or before the
booking that it replaces, so corrects what was published earlier. Nothing expires.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.operators.grouping import not_null
from ridelens.plans.customers import rebooking_outcomes
from ridelens.plans.rides import prepare
from ridelens.streaming.sinks import epoch_writer, latest_per_key, read_epochs, start_update_query

LANDED = ("booking_id", "customer_id", "loaded_at", "booking_ts", "cancelled_flag", "ride_date", "hour", "minute", "second")
KEY = ["booking_id", "customer_id", "loaded_at", "booked_at"]
OUTCOMES_SCHEMA = (
    "booking_id string, customer_id string, loaded_at timestamp_ntz, booked_at timestamp_ntz, "
    "rebooked_at timestamp_ntz, recovered_at timestamp_ntz, copies bigint"
)


def _publisher(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that lands a batch and publishes the outcomes that it changes."""
    landed_dir = table_dir.rstrip("/") + "_landed"
    write_outcomes = epoch_writer(table_dir)
    hour = F.unix_date("ride_date") * 24 + F.col("hour")

    def touched(hours: DataFrame, *shifts: int) -> DataFrame:
        return hours.select("customer_id", F.explode(F.array(*[F.col("_hour") + k for k in shifts])).alias("_hour")).distinct()

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        epoch_dir = f"{landed_dir}/epoch={epoch_id}"
        rows = batch.withColumn("booked_on", F.col("ride_date")).hint("rebalance", "booked_on")
        rows.write.mode("overwrite").partitionBy("booked_on").parquet(epoch_dir)
        fresh = spark.read.schema(batch.schema).parquet(epoch_dir)
        # At most one entry per calendar date; it keeps the scan to the folders of these dates.
        dates = [r[0] for r in fresh.select(F.explode(F.array(*[F.date_add("ride_date", k) for k in (-1, 0, 1)]))).distinct().collect()]
        again = touched(fresh.select("customer_id", hour.alias("_hour")), -1, 0)
        folders = StructType.fromDDL("booked_on date, epoch bigint")
        landed = spark.read.schema(StructType([*batch.schema, *folders])).parquet(landed_dir)
        near = landed.where(F.col("booked_on").isin(dates) & (F.col("epoch") <= epoch_id)).withColumn("_hour", hour)
        outcomes = rebooking_outcomes(near.join(touched(again, 0, 1), ["customer_id", "_hour"], "left_semi"))
        booked_hour = F.unix_date(F.col("booked_at").cast("date")) * 24 + F.hour("booked_at")
        changed = outcomes.withColumn("_hour", booked_hour).join(again, ["customer_id", "_hour"], "left_semi")
        write_outcomes(changed.groupBy(*KEY, "rebooked_at", "recovered_at").agg(F.count("*").alias("copies")), epoch_id)

    return write


def run_rebookings(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> None:
    """Process everything available now and stop; rerun to pick up new files.

    Outcomes go to ``table_dir``, and the landed rows to a folder beside it.
    """
    rows = prepare(stream).where(not_null("customer_id", "booking_ts")).select(*LANDED)
    start_update_query(rows, table_dir, checkpoint_dir, write=_publisher(table_dir)).awaitTermination()


def current_rebookings(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per failed booking row, as last published, with when its customer booked again within the hour."""
    latest = latest_per_key(read_epochs(spark, table_dir, OUTCOMES_SCHEMA), KEY, ["rebooked_at", "recovered_at", "copies"])
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return latest.select(*KEY, "rebooked_at", "recovered_at", copies.alias("_copy")).drop("_copy")
