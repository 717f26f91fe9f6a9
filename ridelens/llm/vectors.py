"""Near-duplicate vectors through a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order. Vectors
at a small angle see nearly the same pivots first, so an inverted list per pair of
pivots holds all vectors with both among their nearest; vectors that share lists, and
so at least two pivots, are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.links import compare_in_buckets, components, spanning
from ridelens.session import broadcast_up_to, ensure_checkpoint_dir, stored

SIMILARITY = 0.98
#: Reference points per length, chosen far apart from a sample of about so many vectors, and how many of them describe a vector.
PIVOTS = 256
SAMPLE = 4096
NEAREST = 5
#: Groups of copies and repeated ids are broadcast up to this many, and joined by a shuffle beyond.
BROADCAST_ROWS = 1_000_000


def _normal(column: pa.Array) -> np.ndarray:
    """Rows of equal length as doubles of norm 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` rows of the sample, each the farthest from those before it."""
    closest = sample @ sample[0]
    chosen = [0]
    while len(chosen) < min(PIVOTS, len(sample)):
        chosen.append(int(np.argmin(closest)))
        closest = np.maximum(closest, sample @ sample[chosen[-1]])
    return sample[chosen]


def pivots_by_length(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Pivots for every length of ``embedding`` that occurs, from a sample of each."""

    def choose(table: pa.Table) -> pa.Table:
        sample = table.sort_by("place").column("embedding").combine_chunks()
        points = choose_pivots(_normal(sample.chunk(0) if isinstance(sample, pa.ChunkedArray) else sample))
        return pa.table({"size": pa.array([points.shape[1]], pa.int32()), "points": pa.array([points.ravel()], pa.list_(pa.float64()))})

    sized = vectors.select(F.size("embedding").alias("size"), "embedding", F.xxhash64("vec_id", "embedding").alias("place"))
    n = sized.groupBy("size").agg(F.count("*").alias("n"))
    share = F.pmod(F.col("place"), F.lit(1 << 30)) / (1 << 30)
    sample = sized.join(F.broadcast(n), "size").where(share * F.col("n") < SAMPLE).select("size", "embedding", "place")
    return {r.size: np.array(r.points).reshape(-1, r.size) for r in sample.groupBy("size").applyInArrow(choose, "size int, points array<double>").collect()}


def _listed(pivots: dict[int, np.ndarray]):
    """A row per vector and pair of its nearest pivots; vectors with fewer than two pivots share one list."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                points = pivots[size]
                near = np.argsort(-(_normal(part.column("embedding")) @ points.T), axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
                spare = np.arange(near.shape[1], NEAREST, dtype=np.int32) + PIVOTS
                near = np.sort(np.c_[near, np.tile(spare, (len(near), 1))], axis=1)
                first, second = np.triu_indices(NEAREST, 1)
                rows = np.repeat(np.arange(len(near)), len(first))
                pair = (near[:, first].astype(np.int64) * 1000 + near[:, second]).ravel()
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, NEAREST * len(rows) + 1, NEAREST, dtype=np.int32)), pa.array(near[rows].ravel()))
                kept = part.select(["vec_id", "copies", "label", "embedding"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(pair), lists, *kept.columns], ["pair", "near", "vec_id", "copies", "label", "embedding"])

    return scan


def _linked(similarity: float):
    """Compares the vectors of one list: each one's number of links to others and their copies, and links enough to connect all.

    Two vectors that share several lists are counted in that of their two first common pivots alone.
    """

    def compare(left: pa.Table, right: pa.Table | None) -> pa.RecordBatch:
        sides = [left.combine_chunks()] if right is None else [left.combine_chunks(), right.combine_chunks()]
        ids = [t.column("vec_id").to_numpy() for t in sides]
        copies = [t.column("copies").to_numpy() for t in sides]
        near = [t.column("near").chunk(0).flatten().to_numpy().reshape(-1, NEAREST) for t in sides]
        rows = [_normal(t.column("embedding").chunk(0)) for t in sides]
        pair = sides[0].column("pair")[0].as_py()
        a, b, n_a, n_b = [], [], [], []
        for at in range(0, len(ids[0]), 512):
            x, y = np.nonzero(rows[0][at:at + 512] @ rows[-1].T >= similarity)
            x += at
            wanted = ids[0][x] < ids[-1][y] if right is None else ids[0][x] != ids[-1][y]
            x, y = x[wanted], y[wanted]
            common = (near[0][x][:, :, None] == near[-1][y][:, None, :]).any(axis=2)
            one = common.argmax(axis=1)
            common[np.arange(len(x)), one] = False
            two = common.argmax(axis=1)
            here = near[0][x, one].astype(np.int64) * 1000 + near[0][x, two] == pair
            a.append(ids[0][x[here]])
            b.append(ids[-1][y[here]])
            n_a.append(copies[-1][y[here]])
            n_b.append(copies[0][x[here]])
        a, b = np.concatenate(a), np.concatenate(b)
        who, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        n = np.zeros(len(who), np.int64)
        np.add.at(n, at, np.concatenate([*n_a, *n_b]))
        u, v = spanning(a, b)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.r_[who, u]), pa.array(np.r_[who, v]), pa.array(np.r_[n, np.zeros(len(u), np.int64)])], ["a", "b", "n"]
        )

    return compare


def near_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", similarity: float = SIMILARITY
) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``similarity``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id that links lead to) and ``kept`` (whether that is its own), one
    row per row of ``vectors``. A vector that is null, empty or zero, holds null or
    non-finite numbers, or has no label or id has no links; vectors of different
    length aren't compared, and rows repeated in full count as one vector. Copies of a
    vector are compared with others once, for all of them. Links that the index finds
    are exact; it can miss a few whose vectors share less than two of their nearest
    pivots.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(embedding).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    digest = F.xxhash64("label", "embedding")
    several = (
        rows.where(usable).groupBy("vec_id").agg((F.min(digest) != F.max(digest)).alias("several"))
        .where("several").select("vec_id", F.col("vec_id").alias("own"))
    )
    # An id with several vectors keeps each of them to itself, so that it isn't linked to its own vectors.
    rows = rows.join(broadcast_up_to(BROADCAST_ROWS, several), "vec_id", "left")
    alike = stored(
        rows.where(usable).distinct().groupBy("label", "embedding", "own").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors"
    )
    dtype = {f.name: f.dataType.simpleString() for f in alike.schema}
    listed = alike.mapInArrow(
        _listed(pivots_by_length(alike)), f"pair bigint, near array<int>, vec_id {dtype['vec_id']}, copies bigint, label {dtype['label']}, embedding {dtype['embedding']}"
    )
    bucketed = listed.select(F.xxhash64("pair", "label", F.size("embedding")).alias("bucket"), "pair", "near", "vec_id", "copies", "embedding")
    found = compare_in_buckets(bucketed, _linked(similarity), "a bigint, b bigint, n bigint").checkpoint()
    counts = found.where("n > 0").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups = components(found.where("n = 0").select("a", "b")).select(F.col("id").alias("vec_id"), "component").checkpoint()
    # Copies find what their first one was linked to by two hashes of the vector.
    hashes = [F.xxhash64("label", "embedding", "own").alias("hash1"), F.xxhash64(F.lit(1), "label", "embedding", "own").alias("hash2")]
    copied = (
        alike.where("copies > 1").select("vec_id", "copies", *hashes).join(counts, "vec_id", "left").join(groups, "vec_id", "left")
        .select("hash1", "hash2", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("all_links"), F.coalesce("component", "vec_id").alias("first"))
    )
    keyed = rows.select("vec_id", *[F.when(usable, h).alias(f"hash{k}") for k, h in enumerate(hashes, 1)])
    linked = keyed.join(broadcast_up_to(BROADCAST_ROWS, copied), ["hash1", "hash2"], "left").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("first", "component", "vec_id")
    return linked.select(
        "vec_id", F.coalesce("all_links", "n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
