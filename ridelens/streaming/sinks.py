"""Exactly-once result tables for streaming queries.

Each micro-batch is written by ``foreachBatch`` into its own ``epoch=<id>``
folder with overwrite, so a batch replayed after a failure replaces its own
earlier output instead of adding to it. Streaming aggregations run in update
mode and write the new values of the keys a batch changed; the current result
is the row of each key from its latest epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelens.sources.fs import path_exists


def epoch_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch to ``table_dir/epoch=<id>``."""
    base = table_dir.rstrip("/")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/epoch={epoch_id}")

    return write


def start_update_query(
    aggregated: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    write: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start a streaming query in update mode, writing changed keys per epoch.

    ``write`` takes the place of the plain epoch writer for tables that need more than that.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write or epoch_writer(table_dir))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_epochs(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All epoch outputs with their ``epoch`` column (empty before the first batch)."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], f"{schema}, epoch bigint")
    return spark.read.parquet(table_dir).withColumn("epoch", F.col("epoch").cast("long"))


def latest_per_key(epochs: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The row of each key from the latest epoch that wrote it."""
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("epoch"))
    return epochs.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
