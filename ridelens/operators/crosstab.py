"""Dense two-way counts (contingency tables) in long form, and their shares.

A contingency table has one cell for every row label times every column label
that occur, with 0 where no row has the pair. The counts are aggregated
first; the dense grid is then built from the aggregated counts only, by
expanding each row label with the set of column labels. That set is computed
once as a scalar subquery over the aggregated counts, so it is as large as the
label vocabulary, never as the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.grouping import not_null


def sparse_counts(df: DataFrame, row: str, col: str, name: str = "rides") -> DataFrame:
    """Counts per observed (row, col) pair with both non-NULL."""
    return df.where(not_null(row, col)).groupBy(row, col).agg(F.count(F.lit(1)).alias(name))


def densify(counts: DataFrame, row: str, col: str, name: str = "rides") -> DataFrame:
    """Fill the grid of every row label times every column label, with 0 for missing pairs.

    Put the label with the smaller vocabulary in ``col``: its distinct values
    travel to every task as one array. Both label sets are read from the
    aggregated counts (labels with at least one row), so every branch of the
    plan shares one aggregation and the source is scanned once.
    """
    occurring = counts.where(F.col(name) > 0)
    labels = occurring.select(F.sort_array(F.collect_set(col))).scalar()
    grid = occurring.select(row).distinct().select(row, F.explode(labels).alias(col))
    return (
        grid.join(counts, on=[row, col], how="left")
        .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
        .select(row, col, name)
    )


def crosstab(df: DataFrame, row: str, col: str, name: str = "rides") -> DataFrame:
    """Dense contingency table of ``row`` against ``col`` in long form."""
    return densify(sparse_counts(df, row, col, name), row, col, name)


def share_within(counts: DataFrame, within: str, value: str = "rides", name: str = "pct") -> DataFrame:
    """Each cell as a percentage of the total of its ``within`` label.

    The window runs over the aggregated table (one row per cell), never over raw rows.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy(within))
    return counts.withColumn(name, F.col(value) * F.lit(100.0) / total)
