"""Data-quality profiles that work on any table and any column names.

* missing values per column, as a share of all rows;
* distinct and repeated values per column, as a share of non-missing values;
* whole-row duplicates.

Missing means NULL, and NaN in floating-point columns. Column names are
quoted, so names with spaces or dots are reported unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ridelens.functions import is_missing, rounded_percent
from ridelens.operators.approx import approx_distinct, nested_as_text
from ridelens.operators.parts import PART_ROWS, sums_by_value
from ridelens.session import broadcast_up_to, stored


def quoted(name: str) -> Column:
    """A column reference that survives spaces, dots and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def _fields(df: DataFrame, weight: str | None = None) -> list[StructField]:
    return [f for f in df.schema.fields if f.name != weight]


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def null_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Missing values per column, in one pass; long form (column_name, total, null_count).

    With ``weight``, each row counts as that many rows (for a table of
    distinct rows with copy counts) and the weight column is not profiled.
    """
    fields = _fields(df, weight)
    w = F.col(weight) if weight else F.lit(1)
    aggs = [F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("_total")] + [
        F.coalesce(F.sum(F.when(is_missing(quoted(f.name), f.dataType), w)), F.lit(0)).cast("long").alias(f"_m{i}")
        for i, f in enumerate(fields)
    ]
    wide = df.agg(*aggs)
    stack = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("null_count"))
        for i, f in enumerate(fields)
    ]
    return wide.select(F.col("_total").alias("total"), F.inline(F.array(*stack))).select(
        "column_name", "total", "null_count"
    )


def missing_profile(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Missing values per column and their share of all rows, highest share first.

    One aggregate pass computes every count. ``pct_missing`` is rounded half to
    even to two decimals and NULL for an empty table, which still reports
    every column with zero counts.
    """
    return (
        null_counts(df, weight)
        .withColumn("pct_missing", rounded_percent("null_count", "total"))
        .orderBy(F.col("pct_missing").desc_nulls_last(), F.col("column_name").asc())
    )


def value_as_text(f: StructField) -> Column:
    """The column as comparable text, NULL when missing; doubles compare by value (-0.0 is 0.0)."""
    c = quoted(f.name)
    if isinstance(f.dataType, (DoubleType, FloatType)):
        c = F.when(F.isnan(c), F.lit(None)).when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
    if isinstance(f.dataType, (ArrayType, MapType, StructType)):
        return nested_as_text(c)
    return c.cast("string")


# Slots a cell value is kept in, by type, so values are compared without formatting them as text.
_SLOTS = {
    "_s": "string",
    "_l": "bigint",
    "_d": "double",
    "_t": "timestamp",
    "_tn": "timestamp_ntz",
    "_dt": "date",
}


def _slot_of(f: StructField) -> str:
    t = f.dataType
    if isinstance(t, StringType):
        return "_s"
    if isinstance(t, (BooleanType, ByteType, ShortType, IntegerType, LongType)):
        return "_l"
    if isinstance(t, (DoubleType, FloatType)):
        return "_d"
    if isinstance(t, TimestampType):
        return "_t"
    if isinstance(t, TimestampNTZType):
        return "_tn"
    if isinstance(t, DateType):
        return "_dt"
    return "_s"


def _slot_value(f: StructField, slot: str) -> Column:
    c = quoted(f.name)
    if slot == "_d":
        return F.when(F.isnan(c), F.lit(None)).when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
    if slot == "_s" and not isinstance(f.dataType, StringType):
        return value_as_text(f)
    return c.cast(_SLOTS[slot])


def distinct_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Exact non-missing and distinct counts per column: (column_name, non_null, distinct_values).

    Each column is read and grouped by itself, so a task holds the distinct values of
    one column only. A partial aggregate removes repeats before the shuffle, except in
    columns of a large table that are estimated to have very many values: these are dealt
    out in parts of bounded size. Columns without values still get a row with zero
    counts. With ``weight``, non-missing counts are weighted.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    many = {}
    if df.count() > PART_ROWS:
        estimates = approx_distinct_counts(df.drop(weight) if weight else df)
        many = {r["column_name"]: r["non_null"] for r in estimates.where(F.col("distinct_values") > PART_ROWS // 4).collect()}
    counts = [df.sparkSession.createDataFrame([], "column_name string, non_null bigint, distinct_values bigint")]
    for f in _fields(df, weight):
        values = df.select(_slot_value(f, _slot_of(f)).alias("_v"), w.alias("_w")).where("_v is not null")
        per_value = sums_by_value(values, "_v", "_w", many.get(f.name, 0))
        counts.append(per_value.agg(F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("non_null"), F.count(F.lit(1)).alias("distinct_values")).select(
            F.lit(f.name).alias("column_name"), "non_null", "distinct_values"
        ))
    return reduce(DataFrame.unionByName, counts)


def repeated_profile_from_counts(counts: DataFrame) -> DataFrame:
    """Repeated-values profile from (column_name, non_null, distinct_values)."""
    repeated = (F.col("non_null") - F.col("distinct_values")).cast("long")
    return (
        counts.select(
            "column_name",
            F.col("distinct_values").cast("long").alias("distinct_values"),
            repeated.alias("repeated_values"),
            rounded_percent(repeated, "non_null").alias("pct_repeated"),
        )
        .orderBy(F.col("pct_repeated").desc_nulls_last(), F.col("column_name").asc())
    )


def repeated_profile(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Distinct values per column and the share of non-missing values that repeat one.

    ``repeated_values`` = non-missing count - distinct count; the share is
    rounded half to even to two decimals and NULL for a column without values.
    Text compares exactly; doubles and timestamps compare by value.
    """
    return repeated_profile_from_counts(distinct_counts(df, weight))


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Like :func:`distinct_counts` with HLL sketch estimates, in one pass without a shuffle of values."""
    fields = _fields(df)
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.count(_slot_value(f, _slot_of(f))).alias(f"_n{i}"))
        aggs.append(approx_distinct(quoted(f.name), f.dataType).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    stack = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"_n{i}").cast("long").alias("non_null"),
            F.col(f"_d{i}").cast("long").alias("distinct_values"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*stack)))


def approx_repeated_profile(df: DataFrame) -> DataFrame:
    """Repeated-values profile with estimated distinct counts, for very wide or large tables."""
    counts = approx_distinct_counts(df).withColumn(
        "distinct_values", F.least(F.col("distinct_values"), F.col("non_null"))
    )
    return repeated_profile_from_counts(counts)


def row_copies(df: DataFrame) -> DataFrame:
    """One row per distinct whole row with its number of copies in ``_copies``.

    Grouping compares NULL equal to NULL and NaN equal to NaN. Rows are first counted
    by a hash, in parts of bounded size; a row that shares its hash with no other is
    passed on as it is, and only the rest are grouped by all columns. Identical rows
    collapse in the map-side partial aggregate, so a set of copies holding a
    third of the table ships one row per map task.
    """
    fields = _fields(df)
    cols = [quoted(f.name) for f in fields]
    # Spark can't hash maps and variants; rows that differ only there share a hash.
    hashed = [quoted(f.name) for f in fields if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]
    rows = df.select(*cols, F.xxhash64(F.lit(0), *hashed).alias("_hash"))
    per_hash = sums_by_value(rows.select("_hash", F.lit(1).cast("long").alias("_n")), "_hash", "_n", df.count())
    shared = stored(per_hash.where("_n > 1").select("_hash"), "shared-hashes")
    shared = broadcast_up_to(2_000_000, shared)
    alone = rows.join(shared, "_hash", "left_anti").select(*cols, F.lit(1).cast("long").alias("_copies"))
    together = rows.join(shared, "_hash", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return alone.unionByName(together)


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Total rows and rows that repeat an earlier identical row (a set of n adds n - 1)."""
    return duplicates_from_copies(row_copies(df))


def duplicates_from_copies(copies: DataFrame) -> DataFrame:
    """Duplicate summary from distinct rows with their copy counts in ``_copies``."""
    return copies.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.col("_copies") - F.lit(1)), F.lit(0)).cast("long").alias("duplicated_rows"),
    )


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows beyond the first copy of each distinct row, as a one-row table."""
    return duplicate_summary(df).select("duplicated_rows")

