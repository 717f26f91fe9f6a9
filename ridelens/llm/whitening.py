"""Whitening vectors with an exactly computed covariance.

Entries become fixed-point integers, so sums have no rounding error and don't depend
on the order of rows. The covariance of two dimensions comes from variances alone, by
polarisation: the variance of their sum is both variances plus twice their covariance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import broadcast_up_to, stored

#: Steps of the fixed-point scale between 0 and 1.
SCALE = 256
#: Entries of this size or more can't be summed exactly and make a vector unusable.
LARGEST = 2.0**31
COMPONENTS = 4
#: Rows squared at once; with entries below ``SMALL`` their sums stay below 2**63.
BLOCK_ROWS = 4096
SMALL = 1 << 24
#: Models, one per vector length, are broadcast up to this many and joined by a shuffle beyond.
BROADCAST_LENGTHS = 1000


def squared_sums(centred: np.ndarray) -> np.ndarray:
    """Sums over rows of each entry (first) and of the square of every two entries' sum, upper triangle by rows.

    On the diagonal an entry meets itself, so its square is counted four times there.
    """
    if np.abs(centred).max(initial=0) >= SMALL:
        centred = centred.astype(object)  # unbounded integers
    pairs = [((centred[:, i:i + 1] + centred[:, i:]) ** 2).sum(axis=0) for i in range(centred.shape[1])]
    return np.concatenate([centred.sum(axis=0), *pairs]).astype(object)


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per vector length, dimension or pair of them that a task has seen, with its sums."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = np.diff(batch.column("centred").offsets.to_numpy())
        for size in np.unique(sizes).tolist():
            rows = batch.column("centred").filter(pa.array(sizes == size)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            for at in range(0, len(rows), BLOCK_ROWS):
                totals[size] = totals.get(size, 0) + squared_sums(rows[at:at + BLOCK_ROWS])
    for size, sums in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(sums), size, np.int32)), pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums.tolist(), pa.decimal128(38, 0))],
            ["size", "place", "total"],
        )


def covariance(n: int, sums: list[int], size: int) -> np.ndarray:
    """The covariance matrix (divisor ``n``) from the summed squares of ``squared_sums`` over ``n`` rows.

    The rows were centred at whole numbers; what is left of the means is taken off
    here. All arithmetic is on whole numbers until the last division.
    """
    first, second = np.triu_indices(size)
    left = np.array(sums[:size], object)
    of_sums = n * np.array(sums[size:], object) - (left[first] + left[second]) ** 2
    spread = np.empty((size, size), object)
    spread[first, second] = spread[second, first] = of_sums
    own = spread.diagonal() // 4
    doubled = spread - own[:, None] - own[None, :]
    return np.array([[d / (2 * n * n) for d in row] for row in doubled.tolist()], np.float64)


def whitening_axes(matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, float | None]:
    """Axes that whiten (one per row), their shares of all variance, and the error of the whitened covariance.

    Directions without variance can't be whitened: their axes are NaN and don't count for the error.
    """
    values, vectors = np.linalg.eigh(matrix)
    values, vectors = values[::-1][:components], vectors.T[::-1][:components]
    trace = float(np.trace(matrix))
    varied = values > trace * len(matrix) * np.finfo(float).eps
    axes = np.full(vectors.shape, np.nan)
    axes[varied] = vectors[varied] / np.sqrt(values[varied])[:, None]
    white = axes[varied] @ matrix @ axes[varied].T
    error = float(np.abs(white - np.eye(len(white))).max()) if len(white) else None
    return axes, values / trace if trace else np.zeros(len(values)), error


def _fit(components: int):
    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size, n = table.column("size")[0].as_py(), table.column("n")[0].as_py()
        matrix = covariance(n, [int(x) for x in table.column("total").to_pylist()], size)
        axes, shares, error = whitening_axes(matrix, components)
        rows = [
            {"component": k, "axis": None if np.isnan(axis).any() else axis.tolist(), "explained": float(share)}
            for k, (axis, share) in enumerate(zip(axes, shares), 1)
        ]
        return pa.table({
            "size": pa.array([size], pa.int32()), "identity_error": pa.array([error], pa.float64()),
            "axes": pa.array([rows], pa.list_(pa.struct({"component": pa.int32(), "axis": pa.list_(pa.float64()), "explained": pa.float64()}))),
        })

    return fit


def whitened_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every vector on the ``components`` axes of greatest variance, scaled so that they have variance 1 and no correlation.

    Means and covariances are those of the different vectors, each counted once
    however often it is repeated. Vectors of different length are whitened apart.
    Returns one row per vector and component: ``vec_id``, ``component`` (from 1),
    ``n`` (different vectors of that length), ``deviation`` (decimal: the sum over
    all dimensions of the squared distance to the mean, both ``n`` times as large, so
    that it is whole), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (largest difference between the whitened
    covariance and the identity). A component without any variance has null
    ``whitened``. Vectors that are null or empty, or hold null, non-finite or
    extremely large (``LARGEST``) entries, are left out; null and repeated ids stay.
    """
    fine = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    rows = (
        vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding")).where((F.size("embedding") > 0) & fine)
        .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))
    )
    different = stored(rows.select("x").distinct().withColumn("size", F.size("x")), "different-vectors")
    sums = different.select("size", F.posexplode("x").alias("place", "value")).groupBy("size", "place").agg(
        F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(20,0)")).alias("total")
    )
    centre = F.round(F.col("total") / F.col("n")).cast("bigint")
    ordered = F.array_sort(F.collect_list(F.struct("place", centre.alias("centre"), F.col("total").cast("decimal(30,0)").alias("total"))))
    means = stored(sums.groupBy("size").agg(F.first("n").alias("n"), ordered.alias("means")), "vector-means")
    means = broadcast_up_to(BROADCAST_LENGTHS, means)
    centred = different.join(means, "size").select(F.zip_with("x", "means", lambda x, m: x - m["centre"]).alias("centred"))
    squares = centred.mapInArrow(_partial_sums, "size int, place int, total decimal(38,0)").groupBy("size", "place").agg(F.sum("total").alias("total"))
    schema = "size int, identity_error double, axes array<struct<component: int, axis: array<double>, explained: double>>"
    models = squares.join(means.select("size", "n"), "size").groupBy("size").applyInArrow(_fit(components), schema)
    models = stored(models.join(means, "size"), "whitening")
    n = F.col("n").cast("decimal(18,0)")
    apart = F.zip_with("x", "means", lambda x, m: (n * x - m["total"]).cast("decimal(30,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    distance = F.zip_with("x", "means", lambda x, m: (x - m["centre"]) - (m["total"] - n * m["centre"]).cast("double") / F.col("n"))
    placed = (
        rows.withColumn("size", F.size("x")).join(broadcast_up_to(BROADCAST_LENGTHS, models), "size")
        .select("vec_id", "n", "identity_error", deviation.alias("deviation"), distance.alias("distance"), F.explode("axes").alias("found"))
    )
    whitened = F.aggregate(F.zip_with("distance", "found.axis", lambda d, a: d * a), F.lit(0.0), lambda total, d: total + d)
    return placed.select(
        "vec_id", "found.component", "n", "deviation", whitened.alias("whitened"), "found.explained", "identity_error"
    )
