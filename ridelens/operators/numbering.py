"""Numbering the rows of a whole table in order, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.session import stored

#: The bits of ``monotonically_increasing_id`` that count rows within a partition.
ROW_BITS = (1 << 33) - 1


def numbered(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """The rows with their place in ``order``, from 1 without gaps, as the long column ``name``.

    Rows are dealt out by range and sorted within each range; a range's first place is
    the number of rows in the ranges before it. Only one row per range meets in one
    task. The numbered rows are written to the shared folder, so rows that tie in
    ``order`` keep the places they got.
    """
    ranges = (
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().bitwiseAND(F.lit(ROW_BITS)).alias("_row"))
    )
    ranges = stored(ranges, "numbered")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_size"))
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return (
        ranges.join(F.broadcast(starts), "_range")
        .select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_start") + F.col("_row") + 1).alias(name))
    )
