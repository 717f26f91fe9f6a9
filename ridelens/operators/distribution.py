"""Exact per-group distributions: quantiles, box-plot statistics and kernel densities.

All three start from the same compact table: one row per group and distinct
value with its number of occurrences. Spark builds it with a partial
aggregate before the shuffle, so repeated values (prices, minutes and
kilometres with one or two decimals) collapse on the map side.

Ranks are exact and never need a whole group in one task: the table is dealt
out by range of group and value, in parts of about equal numbers of distinct
values, and stored with the number of each part. The totals of the parts give
each part's offset, and only the parts that hold a wanted rank are sorted.
Fences, whiskers, outliers and densities follow from small per-group tables
joined back to the stored values, so the raw rows are scanned once.

Quantiles interpolate linearly between sorted values at position p*(n-1).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.grouping import not_null
from ridelens.session import broadcast_up_to, stored

_CNT = "_cnt"
_UPTO = "_upto"
_N = "_n"
_SLICE = "_slice"

# Groups whose fences are broadcast (a few numbers each); more are joined by a shuffle.
BROADCAST_GROUPS = 100_000


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def weighted_values(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """One row per group and distinct non-NULL value, with its count in ``_cnt``."""
    k = _keys(keys)
    return df.where(not_null(*k, value)).groupBy(*k, value).agg(F.count(F.lit(1)).alias(_CNT))


def in_slices(wv: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The (keys, value, ``_cnt``) table stored in order of group and value, with ``_slice`` numbering its parts."""
    ranged = wv.repartitionByRange(*keys, value).withColumn(_SLICE, F.spark_partition_id())
    return stored(ranged, "distinct-values")


def _value_at_rank(rank: Column, value: str) -> Column:
    """The value whose block of sorted positions holds ``rank`` (0-based)."""
    return F.when((F.col(_UPTO) - F.col(_CNT) <= rank) & (rank < F.col(_UPTO)), F.col(value))


def _quantile_table(
    sliced: DataFrame, keys: list[str], value: str, probs: dict[str, float], with_mean: bool
) -> DataFrame:
    """One row per group: ``n``, optionally ``mean``, and each quantile of ``probs``, from :func:`in_slices`."""
    group = Window.partitionBy(*keys)
    earlier = group.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(*keys, _SLICE).agg(
        F.sum(_CNT).alias("_in_slice"), F.sum(F.col(value) * F.col(_CNT)).alias("_slice_sum")
    )
    slices = totals.select(
        *keys,
        _SLICE,
        "_in_slice",
        F.coalesce(F.sum("_in_slice").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_in_slice").over(group).alias(_N),
        (F.sum("_slice_sum").over(group) / F.sum("_in_slice").over(group)).alias("_mean"),
    )
    wanted = F.lit(False)
    for p in probs.values():
        pos = (F.col(_N) - F.lit(1)).cast("double") * F.lit(float(p))
        wanted = wanted | ((F.ceil(pos) >= F.col("_offset")) & (F.floor(pos) < F.col("_offset") + F.col("_in_slice")))
    within = Window.partitionBy(*keys, _SLICE).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = sliced.join(slices.where(wanted), on=[*keys, _SLICE]).withColumn(
        _UPTO, F.col("_offset") + F.sum(_CNT).over(within)
    )
    aggs = [F.first(_N).alias("n")]
    if with_mean:
        aggs.append(F.first("_mean").alias("mean"))
    for name, p in probs.items():
        pos = (F.col(_N) - F.lit(1)).cast("double") * F.lit(float(p))
        aggs.append(F.max(_value_at_rank(F.floor(pos), value)).alias(f"_{name}_lo"))
        aggs.append(F.max(_value_at_rank(F.ceil(pos), value)).alias(f"_{name}_hi"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"_{name}_frac"))
    table = ranked.groupBy(*keys).agg(*aggs)
    out = [*keys, F.col("n").cast("long").alias("n")] + (["mean"] if with_mean else [])
    out += [
        (F.col(f"_{n}_lo") + F.col(f"_{n}_frac") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n) for n in probs
    ]
    return table.select(*out)


def quantiles(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    probs: dict[str, float],
    with_mean: bool = False,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per non-NULL key.

    Returns the keys, ``n`` (non-NULL values), optionally ``mean``, and one
    column per entry of ``probs``. Groups without values have no row.
    """
    k = _keys(keys)
    return _quantile_table(in_slices(weighted_values(df, k, value), k, value), k, value, probs, with_mean)


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

BOX_COLUMNS = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]


def box_from_weighted(
    wv: DataFrame,
    keys: list[str],
    value: str,
    fences: bool = False,
) -> DataFrame:
    """Box-plot statistics from a (keys, value, ``_cnt``) table; see :func:`box_stats`."""
    wv = in_slices(wv, keys, value)
    quarts = _quantile_table(wv, keys, value, QUARTILES, False)
    iqr = F.col("q3") - F.col("q1")
    quarts = quarts.withColumns(
        {"low_fence": F.col("q1") - F.lit(1.5) * iqr, "high_fence": F.col("q3") + F.lit(1.5) * iqr}
    )
    quarts = broadcast_up_to(BROADCAST_GROUPS, stored(quarts, "quartiles"))
    v = F.col(value)
    outside = (v < F.col("low_fence")) | (v > F.col("high_fence"))
    ends = (
        wv.join(quarts.select(*keys, "low_fence", "high_fence"), on=keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(v >= F.col("low_fence"), v)).alias("_in_low"),
            F.max(F.when(v <= F.col("high_fence"), v)).alias("_in_high"),
            F.coalesce(F.sum(F.when(outside, F.col(_CNT))), F.lit(0)).cast("long").alias("outliers"),
        )
    )
    out = quarts.join(ends, on=keys).select(
        *keys,
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("_in_low")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("_in_high")).alias("whisker_high"),
        "outliers",
        "low_fence",
        "high_fence",
    )
    cols = keys + BOX_COLUMNS + (["low_fence", "high_fence"] if fences else [])
    return out.select(*cols)


def box_stats(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    fences: bool = False,
) -> DataFrame:
    """Box-plot statistics of ``value`` per non-NULL key.

    ``q1``, ``median`` and ``q3`` interpolate linearly. The fences lie 1.5
    interquartile ranges beyond the quartiles; the whiskers are the most
    extreme values within the fences but never inside the box; outliers are
    the values strictly beyond a fence. With ``fences``, the fences are
    returned as ``low_fence`` and ``high_fence``.
    """
    k = _keys(keys)
    return box_from_weighted(weighted_values(df, k, value), k, value, fences)


def box_outliers(df: DataFrame, box: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """The rows of ``df`` whose ``value`` lies strictly beyond its group's fences.

    ``box`` holds one row per group (from :func:`box_stats` with ``fences``). It is
    computed and stored first; up to ``BROADCAST_GROUPS`` groups are broadcast, so the
    rows of a large group stay where they are.
    """
    k = _keys(keys)
    fences = broadcast_up_to(BROADCAST_GROUPS, stored(box.select(*k, "low_fence", "high_fence"), "fences"))
    v = F.col(value)
    return (
        df.where(not_null(*k, value))
        .join(fences, on=k, how="inner")
        .where((v < F.col("low_fence")) | (v > F.col("high_fence")))
    )


def group_density(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    points: int = 100,
) -> DataFrame:
    """Gaussian kernel density of ``value`` per group on an even grid.

    Bandwidth by Scott's rule, ``h = s * n^(-1/5)`` with ``s`` the sample
    standard deviation; the grid runs from ``min - 2h`` to ``max + 2h`` in
    ``points`` steps and the density is the true one (integrating to 1). A
    group with one value or no spread gets one row at its value with grid
    index 0 and a NULL density. Each distinct value meets each grid point
    once, weighted by its count, so the work grows with distinct values times
    ``points``, not with rows.

    Returns keys, ``grid_index``, ``value`` (the grid point) and ``density``.
    """
    k = _keys(keys)
    return _density_table(stored(weighted_values(df, k, value), "distinct-values"), k, value, points)


def group_violin(df: DataFrame, keys: str | Sequence[str], value: str, points: int = 100) -> DataFrame:
    """The density curve of :func:`group_density` with each group's quartiles, from one scan of the rows."""
    k = _keys(keys)
    sliced = in_slices(weighted_values(df, k, value), k, value)
    quartiles = _quantile_table(sliced, k, value, QUARTILES, False).drop("n")
    return _density_table(sliced, k, value, points).join(quartiles, on=k)


def _density_table(wv: DataFrame, k: list[str], value: str, points: int) -> DataFrame:
    """Density curves from a stored (keys, value, ``_cnt``) table; see :func:`group_density`."""
    x = F.col(value)
    c = F.col(_CNT)
    first = wv.groupBy(*k).agg(
        F.sum(c).alias(_N),
        (F.sum(x * c) / F.sum(c)).alias("_mean"),
        F.min(x).alias("_min"),
        F.max(x).alias("_max"),
    )
    first = broadcast_up_to(BROADCAST_GROUPS, stored(first, "group-means"))
    spread = (
        wv.join(first.select(*k, "_mean"), on=k)
        .groupBy(*k)
        .agg(F.sum(c * (x - F.col("_mean")) * (x - F.col("_mean"))).alias("_ss"))
    )
    stats = first.join(spread, on=k).withColumn(
        "_sd", F.sqrt(F.try_divide(F.col("_ss"), (F.col(_N) - F.lit(1)).cast("double")))
    )
    stats = stats.withColumn("_h", F.col("_sd") * F.pow(F.col(_N).cast("double"), F.lit(-0.2)))
    # A weighted mean of equal values can miss them by a rounding error, so the extremes decide.
    has_curve = F.col("_min") < F.col("_max")

    h = F.col("_h")
    grid = stats.where(has_curve).select(
        *k, "_min", "_max", "_h", _N, F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index")
    )
    point = F.col("_min") - F.lit(2.0) * h + F.col("grid_index") * (
        F.col("_max") - F.col("_min") + F.lit(4.0) * h
    ) / F.lit(float(points - 1))
    grid = broadcast_up_to(BROADCAST_GROUPS, stored(grid.withColumn("_p", point), "density-grids"))
    z = (F.col("_p") - x) / h
    norm = F.col(_N) * h * F.lit(math.sqrt(2.0 * math.pi))
    curves = (
        wv.join(grid, on=k)
        .groupBy(*k, "grid_index")
        .agg(
            F.first("_p").alias(value),
            (F.sum(c * F.exp(-(z * z) / F.lit(2.0))) / F.first(norm)).alias("density"),
        )
    )
    flat = stats.where(~has_curve).select(
        *k, F.lit(0).alias("grid_index"), F.col("_min").alias(value), F.lit(None).cast("double").alias("density")
    )
    return curves.select(*k, F.col("grid_index").cast("int"), value, "density").unionByName(flat)
