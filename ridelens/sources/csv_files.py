"""Reading header CSV files into typed tables, the way a header CSV reader without a schema does.

Three steps, each usable on its own:

1. :func:`read_csv_files` scans the files with Spark's CSV reader, every
   column as text (doubled quotes unescaped, files split across tasks);
2. :func:`null_tokens` turns the standard missing-value spellings into NULL;
3. :func:`infer_types` decides each column's type from all of its values in
   one aggregate pass (one row of counts reaches the driver, as a schema
   decision) and casts the columns in one projection.

Dates and times are never inferred; booleans only from true/false spellings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridelens.functions import DECIMAL_PATTERN, INTEGER_PATTERN, to_number
from ridelens.operators.profile import quoted
from ridelens.sources.exports import BOOLEAN_SPELLINGS, MISSING_SPELLINGS

# Column with the whole text of lines whose number of fields isn't the declared one.
ODD_LINE = "_line"


def read_csv_files(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Scan header CSV files with every column as text.

    With ``columns``, the schema is declared: short lines are padded with NULL, and
    lines with further fields, empty or not, are left to :func:`overlong_csv_rows`, so the
    two account for every line. Otherwise the first file's header names the columns.
    Empty fields stay empty strings so that :func:`null_tokens` decides what is missing.
    """
    if columns is not None:
        return _declared(spark, paths, columns).where(~_overlong(columns)).drop(ODD_LINE)
    return _reader(spark).csv(list(paths) if not isinstance(paths, str) else paths)


def overlong_csv_rows(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The rows with more fields than ``columns``, with their whole text as ``_line``."""
    return _declared(spark, paths, columns).where(_overlong(columns))


def _overlong(columns: Sequence[str]) -> Column:
    """Whether a line has more fields than ``columns``: it has as many commas outside quotes."""
    commas = F.regexp_count(F.regexp_replace(ODD_LINE, '"[^"]*("|$)', ""), F.lit(","))
    # Spark reads the text of a line only together with one of its fields.
    read = F.coalesce(quoted(columns[0]), F.col(ODD_LINE)).isNotNull()
    return F.coalesce((commas >= len(columns)) & read, F.lit(False))


def _declared(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """All rows under the declared columns, and the text of lines with more or fewer fields."""
    schema = StructType([StructField(c, StringType()) for c in [*columns, ODD_LINE]])
    reader = _reader(spark).schema(schema).option("mode", "PERMISSIVE").option("enforceSchema", True)
    # Fields can only be counted if all of them are read.
    reader = reader.option("columnNameOfCorruptRecord", ODD_LINE).option("columnPruning", False)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def _reader(spark: SparkSession) -> DataFrameReader:
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("inferSchema", False)
    )


def null_tokens(df: DataFrame, tokens: Sequence[str] = MISSING_SPELLINGS) -> DataFrame:
    """Every text column with the missing-value spellings replaced by NULL."""
    out = []
    for f in df.schema.fields:
        c = quoted(f.name)
        out.append((F.when(~c.isin(*tokens), c) if isinstance(f.dataType, StringType) else c).alias(f.name))
    return df.select(*out)


def inferred_types(df: DataFrame) -> dict[str, str]:
    """Each text column's inferred type: bigint, double, boolean or string (double when all NULL)."""
    fields = [f for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = []
    for i, f in enumerate(fields):
        c = quoted(f.name)
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.count_if(c.rlike(INTEGER_PATTERN)).alias(f"i{i}"),
            F.count_if(c.rlike(DECIMAL_PATTERN)).alias(f"d{i}"),
            F.count_if(c.isin(*BOOLEAN_SPELLINGS)).alias(f"b{i}"),
        ]
    if not aggs:
        return {}
    row = df.agg(*aggs).first()
    types = {}
    for i, f in enumerate(fields):
        n = row[f"n{i}"]
        if n == 0:
            types[f.name] = "double"
        elif row[f"i{i}"] == n:
            types[f.name] = "bigint"
        elif row[f"d{i}"] == n:
            types[f.name] = "double"
        elif row[f"b{i}"] == n:
            types[f.name] = "boolean"
        else:
            types[f.name] = "string"
    return types


def infer_types(df: DataFrame) -> DataFrame:
    """Cast every text column to its inferred type in one projection."""
    types = inferred_types(df)
    out = []
    for f in df.schema.fields:
        c = quoted(f.name)
        t = types.get(f.name)
        if t == "bigint":
            c = c.try_cast("bigint")
        elif t == "double":
            c = to_number(c)
        elif t == "boolean":
            c = F.when(c.isNotNull(), c.isin("True", "true", "TRUE"))
        out.append(c.alias(f.name))
    return df.select(*out)
