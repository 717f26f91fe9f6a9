"""Removal of lines that repeat, exactly or nearly, an earlier line of the corpus.

An exact set-similarity join. A line is the set of its words. Words are ordered by
rarity over the whole corpus; two sets with a Jaccard similarity of at least t then
share a word among the first n - ceil(t n) + 1 words of each, so only these prefixes
are joined. Sizes, positions and 128 parity bits rule out most candidates before
the lines' words are read again and their similarity is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.links import sorted_groups
from ridelens.session import broadcast_up_to, ensure_checkpoint_dir, stored

SIMILARITY = 0.8
#: Words are counted in so many hash buckets, which bounds what each task is sent (4 bytes a bucket).
COUNT_BITS = 18
REST_BITS = 44 - COUNT_BITS
#: Ids and words are broadcast up to this many (some 50 MB in memory), and joined by a shuffle beyond.
BROADCAST_ROWS = 1_000_000
#: Candidates kept per line and word at first; lines that none of them matches are compared with all.
FIRST_CANDIDATES = 8

LINE = "doc_id bigint, line_no int"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a batch of texts: each line's text index and number, each line's word count, and all words' hashes."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    offsets = lines.offsets.to_numpy()
    per_text = np.diff(offsets)
    trimmed = pc.ascii_trim_whitespace(lines.flatten())
    words = pc.ascii_split_whitespace(trimmed)
    sizes = np.diff(words.offsets.to_numpy())
    coded = words.flatten().dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    flat = hashes[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64)
    blank = pc.equal(trimmed, "").to_numpy(zero_copy_only=False)  # split into one empty word
    flat, sizes = flat[np.repeat(~blank, sizes)], np.where(blank, 0, sizes)
    text = np.repeat(np.arange(len(per_text)), per_text)
    return text, np.arange(len(text)) - np.repeat(offsets[:-1] - offsets[0], per_text), sizes, flat


def _sliced(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each hash bucket occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in _sliced(batches):
            flat = _word_hashes(batch.column(0))[3]
            total += np.bincount((flat >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def _by_rarity(flat: np.ndarray, sizes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lines' distinct words, rarest first within each line, as (line, word) arrays.

    A word is its bucket's rank and ``REST_BITS`` more bits of its hash, 44 bits in all.
    """
    line = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    bucket = (flat >> np.uint64(64 - COUNT_BITS)).astype(np.int64)
    word = (ranks[bucket] << np.uint64(REST_BITS)) | (flat & np.uint64((1 << REST_BITS) - 1))
    parts = []
    ends = np.cumsum(sizes)
    for first in range(0, len(sizes), 1 << 19):
        last = min(first + (1 << 19), len(sizes))
        span = slice(ends[first] - sizes[first], ends[last - 1])
        packed = np.unique(((line[span] - np.uint64(first)) << np.uint64(44)) | word[span])
        parts.append(((packed >> np.uint64(44)).astype(np.int64) + first, (packed & np.uint64((1 << 44) - 1)).astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2


def _prefixes(ranks: np.ndarray, similarity: float):
    """Per line: two order-free sums that identify its word set, its size, parity bits and rarest words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            ids = batch.column("doc_id")
            text, number, sizes, flat = _word_hashes(batch.column("text"))
            line, word = _by_rarity(flat, sizes, ranks)
            n = np.bincount(line, minlength=len(sizes))
            kept = np.flatnonzero(n)
            if not len(kept):
                continue
            sizes = n[kept]
            starts = np.r_[0, np.cumsum(sizes)[:-1]]
            mixed = (word.astype(np.uint64) + np.uint64(1)) * _MIX
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(32)
            sums = [np.add.reduceat(x, starts).view(np.int64) for x in (mixed, mixed * mixed)]
            bit = np.uint64(1) << (mixed >> np.uint64(58))
            upper = (mixed & np.uint64(1)).astype(bool)
            bits = [np.bitwise_xor.reduceat(np.where(side, bit, np.uint64(0)), starts).view(np.int64) for side in (upper, ~upper)]
            head = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
            in_head = np.arange(len(word)) - np.repeat(starts, sizes) < np.repeat(head, sizes)
            offsets = np.r_[0, np.cumsum(head)].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(text[kept])), pa.array(number[kept].astype(np.int32)), pa.array(sums[0]), pa.array(sums[1]),
                    pa.array(sizes.astype(np.int32)), *map(pa.array, bits), pa.ListArray.from_arrays(pa.array(offsets), pa.array((mixed[in_head] >> np.uint64(32)).astype(np.uint32).view(np.int32))),
                ],
                ["doc_id", "line_no", "sum1", "sum2", "n", "bits1", "bits2", "head"],
            )

    return scan


def _candidates(similarity: float, most: int | None):
    """Earlier lines that may match, from lines sorted by shared word and order; at most ``most`` per line and word."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "word"):
            word, n, pos, doc, line = (table.column(c).to_numpy() for c in ("word", "n", "pos", "doc_id", "line_no"))
            probe = table.column("probe").to_numpy() if "probe" in table.column_names else True
            bits = np.stack([table.column(c).to_numpy().view(np.uint64) for c in ("bits1", "bits2")], axis=1)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            place = np.arange(len(word)) - np.repeat(first, np.diff(np.r_[first, len(word)]))
            active = np.flatnonzero((place > 0) & probe)
            left = np.full(len(word), np.iinfo(np.int64).max if most is None else most)
            back = 1
            while len(active):
                other = active - back
                both = n[active] + n[other]
                need = both * similarity / (1 + similarity) - 1e-9
                alike = np.flatnonzero(np.minimum(n[active], n[other]) >= need)
                a, b, both, need = active[alike], other[alike], both[alike], np.ceil(need[alike])
                fits = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1) <= both - 2 * need
                a, b, need = a[fits], b[fits], need[fits]
                fits = np.minimum(n[a] - pos[a], n[b] - pos[b]) + np.minimum(pos[a], pos[b]) >= need
                a, b = a[fits], b[fits]
                left[a] -= 1
                if len(a):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc[a]), pa.array(line[a]), pa.array(doc[b]), pa.array(line[b]), pa.array((left[a] == 0) & (place[a] > back))],
                        ["doc_id", "line_no", "match_doc_id", "match_line_no", "more"],
                    )
                back += 1
                active = active[(place[active] >= back) & (left[active] > 0)]

    return scan


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _sliced(batches):
        ids = batch.column("doc_id")
        text, number, sizes, flat = _word_hashes(batch.column("text"))
        offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(text)), pa.array(number.astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(flat.view(np.int64)))],
            ["doc_id", "line_no", "words"],
        )


def _pairs(heads: DataFrame, similarity: float, most: int | None) -> DataFrame:
    """Distinct pairs of lines that share a word of their prefixes and pass all bounds."""
    found = (
        heads.repartition("word").sortWithinPartitions("word", "doc_id", "line_no")
        .mapInArrow(_candidates(similarity, most), f"{LINE}, match_doc_id bigint, match_line_no int, more boolean")
    )
    return found.groupBy("doc_id", "line_no", "match_doc_id", "match_line_no").agg(F.max("more").alias("more")).checkpoint()


def _verified(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose word sets are similar enough, from the texts of their documents."""
    lines = pairs.select("doc_id", "line_no").unionByName(
        pairs.select(F.col("match_doc_id").alias("doc_id"), F.col("match_line_no").alias("line_no"))
    ).distinct()
    ids = lines.select("doc_id").distinct()
    read = docs.join(broadcast_up_to(BROADCAST_ROWS, ids), "doc_id", "left_semi")
    words = (
        read.mapInArrow(_words_of, f"{LINE}, words array<bigint>")
        .join(lines, ["doc_id", "line_no"], "left_semi")
        .groupBy("doc_id", "line_no").agg(F.array_distinct(F.first("words")).alias("words"))
    )
    other = words.select(F.col("doc_id").alias("match_doc_id"), F.col("line_no").alias("match_line_no"), F.col("words").alias("match_words"))
    common = F.size(F.array_intersect("words", "match_words"))
    return (
        pairs.join(words, ["doc_id", "line_no"]).join(other, ["match_doc_id", "match_line_no"])
        .select("doc_id", "line_no", "match_doc_id", "match_line_no", (common / (F.size("words") + F.size("match_words") - common)).alias("similarity"))
        .where(F.col("similarity") >= similarity - 1e-9)
    )


def repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Every line with a similar earlier line: ``doc_id``, ``line_no`` (from 0) and one earlier match.

    Lines are ordered by document id and line number. A line counts as repeated if
    any earlier line, itself repeated or not, has a Jaccard similarity of at least
    ``similarity`` between the sets of words, which are runs without ASCII white
    space. Lines without words, documents without text and documents without an id
    take no part; rows that repeat an id are taken as one document, of which one
    row's text counts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null and text is not null")
    order = np.argsort(word_counts(docs), kind="stable")
    ranks = np.empty(len(order), np.uint64)
    ranks[order] = np.arange(len(order), dtype=np.uint64)
    lines = stored(
        docs.mapInArrow(_prefixes(ranks, similarity), f"{LINE}, sum1 bigint, sum2 bigint, n int, bits1 bigint, bits2 bigint, head array<int>"),
        "lines",
    )
    sets = stored(
        lines.groupBy("sum1", "sum2").agg(
            F.min(F.struct("doc_id", "line_no", "n", "bits1", "bits2", "head")).alias("first"), F.count("*").alias("copies")
        ).select("sum1", "sum2", "copies", "first.*"),
        "line-sets",
    )
    first = sets.where("copies > 1").select("sum1", "sum2", F.col("doc_id").alias("match_doc_id"), F.col("line_no").alias("match_line_no"))
    exact = lines.join(first, ["sum1", "sum2"]).where(
        F.struct("doc_id", "line_no") > F.struct("match_doc_id", "match_line_no")
    ).select("doc_id", "line_no", "match_doc_id", "match_line_no", F.lit(1.0).alias("similarity"))

    heads = sets.select("doc_id", "line_no", "n", "bits1", "bits2", F.posexplode("head").alias("pos", "word"))
    pairs = _pairs(heads, similarity, FIRST_CANDIDATES)
    near = _verified(docs, pairs, similarity).checkpoint()
    open_lines = pairs.where("more").select("doc_id", "line_no").distinct().join(near, ["doc_id", "line_no"], "left_anti").checkpoint()
    if not open_lines.isEmpty():
        flags = broadcast_up_to(BROADCAST_ROWS, open_lines.withColumn("probe", F.lit(True)))
        words = heads.join(flags, ["doc_id", "line_no"]).select("word").distinct().checkpoint()
        probes = heads.join(broadcast_up_to(BROADCAST_ROWS, words), "word", "left_semi").join(flags, ["doc_id", "line_no"], "left")
        pairs = _pairs(probes.fillna(False, ["probe"]), similarity, None)
        near = near.unionByName(_verified(docs, pairs, similarity))
    match = F.struct("match_doc_id", "match_line_no", "similarity")
    nearest = near.groupBy("doc_id", "line_no").agg(F.min(match).alias("match")).select("doc_id", "line_no", "match.*")
    return exact.distinct().unionByName(nearest)


def without_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """The rows of ``docs`` with repeated lines taken out of their text, and ``lines_removed`` added.

    See ``repeated_lines`` for what counts as repeated. A text that loses all its
    lines becomes empty; a null text stays null. Other columns are kept as they are, but
    for an own ``lines_removed``, which is replaced. Rows that share an id stay whole.
    """
    shared = docs.groupBy(F.col(doc_id).cast("bigint").alias("doc_id")).count().where("count > 1").select("doc_id")
    gone = (
        repeated_lines(docs, doc_id, text, similarity).join(shared, "doc_id", "left_anti")
        .groupBy(F.col("doc_id").alias("_gone_id")).agg(F.collect_set("line_no").alias("_gone"))
    )
    joined = docs.join(gone, docs[doc_id] == gone["_gone_id"], "left")
    kept = F.filter(F.split(docs[text], "\n", -1), lambda line, at: ~F.array_contains("_gone", at))
    cleaned = F.when(F.col("_gone").isNull(), docs[text]).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *[cleaned.alias(c) if c == text else docs[c] for c in docs.columns if c != "lines_removed"],
        F.greatest(F.size("_gone"), F.lit(0)).alias("lines_removed"),
    )
