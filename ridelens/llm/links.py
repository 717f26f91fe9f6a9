"""Finding linked rows: comparisons inside key buckets, and the groups that links form."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import ensure_checkpoint_dir

#: Rows of one bucket that a task compares at once; larger buckets are dealt out as pairs of blocks.
BLOCK_ROWS = 4096
#: Blocks that a large bucket is dealt into.
BLOCKS = 16


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``: the last group of a batch waits for its rest."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        elif waiting and waiting[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting)


def compare_in_buckets(
    rows: DataFrame, compare: Callable[[pa.Table, pa.Table | None], pa.RecordBatch], links: str
) -> DataFrame:
    """Links that ``compare`` finds between rows with equal ``bucket`` (a long column).

    ``compare(rows, None)`` compares the rows of one bucket with each other, and
    ``compare(left, right)`` the rows of two blocks of it; both return a batch with
    the columns of ``links``, a DDL schema. A bucket of more than ``BLOCK_ROWS``
    rows is dealt out by row hash as pairs of blocks, which other tasks compare, so
    no bucket is one task's work and every pair of rows is compared. On the way the
    other columns are numbered, so they may have any name.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    given = [c for c in rows.columns if c != "bucket"]
    payload = [f"given_{k}" for k in range(len(given))]
    names = [f.split()[0] for f in links.split(",")]
    ordered = rows.select("bucket", *[F.col(c).alias(n) for c, n in zip(given, payload)])
    spill = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ordered.schema if f.name != "bucket")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "bucket"):
            keys = table.column("bucket").to_numpy()
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                group = table.slice(start, size)
                if size > BLOCK_ROWS:
                    for batch in group.to_batches():
                        empty = [pa.nulls(batch.num_rows, found_schema.field(n).type) for n in names]
                        yield pa.RecordBatch.from_arrays([*empty, *batch.columns], schema=scan_schema)
                else:
                    found = compare(group.rename_columns(["bucket", *given]), None)
                    if found.num_rows:
                        empty = [pa.nulls(found.num_rows, f.type) for f in scan_schema][len(names):]
                        yield pa.RecordBatch.from_arrays([*found.columns, *empty], schema=scan_schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "pair"):
            keys = table.column("pair").to_numpy()
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                group = table.slice(start, end - start)
                side = group.column("side").to_numpy()
                left, right = (group.filter(pa.array(side == k)).select(payload).rename_columns(given) for k in (0, 1))
                found = compare(left, right if right.num_rows else None) if left.num_rows else None
                if found is not None and found.num_rows:
                    yield found

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    found_schema = to_arrow_schema(StructType.fromDDL(links))
    scan_schema = pa.schema([*found_schema, *to_arrow_schema(ordered.schema)])
    first = (
        ordered.repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(scan, f"{links}, bucket bigint, {spill}")
        .checkpoint()
    )
    found = first.where(F.col("bucket").isNull()).select(*names)
    large = first.where(F.col("bucket").isNotNull()).select("bucket", *payload)
    if large.isEmpty():
        return found
    own = F.pmod(F.xxhash64(*payload), F.lit(BLOCKS)).cast("int")
    low, high = F.least("own", "other"), F.greatest("own", "other")
    dealt = (
        large.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
        .select(
            F.xxhash64("bucket", low, high).alias("pair"),
            F.when(F.col("own") == low, 0).otherwise(1).alias("side"),
            *payload,
        )
    )
    rest = dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(blocks, links)
    return found.unionByName(rest)


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few of the links as keep everything connected that the links connect."""
    if len(a) < 2:
        return a, b
    ids, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = flat[:len(a)], flat[len(a):]
    root = np.arange(len(ids))
    while True:
        low = root.copy()
        np.minimum.at(low, u, root[v])
        np.minimum.at(low, v, root[u])
        low = low[low]
        if (low == root).all():
            break
        root = low
    child = np.flatnonzero(root != np.arange(len(ids)))
    return ids[child], ids[root[child]]


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as columns ``id`` and ``component``.

    ``links`` has long columns ``a`` and ``b``. Each round hooks every id to the
    smallest neighbour of its neighbourhood, alternating between larger and smaller
    neighbours, until the links form stars around the smallest ids. Links stay at
    most as many as before, and every round is checkpointed, so a lost executor
    costs one round. Ids without links are not returned.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = (
            small.select("u", F.col("m").alias("v"))
            .unionByName(small.select(F.col("v").alias("u"), F.col("m").alias("v")))
            .where("u != v").distinct().checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
