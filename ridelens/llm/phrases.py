"""Phrases: words that stand together more often than chance.

Words become numbers by falling frequency, so the counts of neighbouring numbers crowd
into the first tiles of a square table, which are counted by direct addressing; the
sparse rest is sorted. Frequent pairs are then numbered like words themselves, and two
overlapping pairs side by side are a phrase of three words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.numbering import numbered
from ridelens.session import stored

LEAST = 10
LIMIT = 2000
#: Share of a phrase's occurrences inside one longer phrase from which it is left out.
INSIDE_PCT = 50
#: Text is looked at in chunks of about so many bytes, cut between pieces.
CHUNK_BYTES = 1 << 20
#: Side of a tile of the pair table, and pairs from which a tile is counted by direct addressing.
SIDE = 1 << 10
DENSE_PAIRS = 1 << 16
#: Size of the filter that leaves out most infrequent pairs early, and bytes that Spark's bitmap functions put in a block.
SLOT_BITS = 26
BLOCK_BYTES = 4096

PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
#: What each byte is: part of a word (2), white space between words (0) or the end of a piece (1).
KIND = np.full(256, 2, np.uint8)
KIND[[9, 32]] = 0
KIND[[k for k in range(256) if PIECE_END.match(bytes([k]))]] = 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def split_words(data: bytes) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of a text, and the places in this list at which a new piece begins."""
    raw = np.frombuffer(data, np.uint8)
    kind = KIND[raw]
    inside = kind == 2
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    starts, ends = edges[::2], edges[1::2]
    piece = np.cumsum(kind == 1)[starts]
    offsets = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(LOWER[raw[inside]]))
    return words, np.flatnonzero(np.diff(piece)) + 1


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of numbers and how often each occurs.

    Pairs are dealt into square tiles. A crowded tile is one dense table with a cell per
    pair; the pairs of all others are sorted and counted in runs.
    """
    corner = (first < 16 * SIDE) & (second < 16 * SIDE)
    tile = np.where(corner, first // SIDE * 16 + second // SIDE, 256)
    crowded = np.flatnonzero(np.bincount(tile, minlength=257)[:256] >= DENSE_PAIRS)
    found = []
    for t in crowded.tolist():
        here = tile == t
        cells = np.bincount(first[here] % SIDE * SIDE + second[here] % SIDE, minlength=SIDE * SIDE)
        cell = np.flatnonzero(cells)
        found.append((t // 16 * SIDE + cell // SIDE, t % 16 * SIDE + cell % SIDE, cells[cell]))
    rest = ~np.isin(tile, crowded)
    first, second = first[rest], second[rest]
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    runs = np.flatnonzero(np.r_[len(first) > 0, (first[1:] != first[:-1]) | (second[1:] != second[:-1])][:len(first)])
    found.append((first[runs], second[runs], np.diff(np.r_[runs, len(first)])))
    return tuple(np.concatenate(part) for part in zip(*found))


def _chunks(texts: pa.Array) -> Iterator[bytes]:
    """The texts one after the other as separate pieces, in chunks of bounded size that end between pieces."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + CHUNK_BYTES)) + 1
        data = "\n".join(t for t in texts[first:last].to_pylist() if t).encode("utf-8", "replace")
        at = 0
        while at < len(data):
            end = PIECE_END.search(data, at + CHUNK_BYTES)
            yield data[at:end.end() if end else len(data)]
            at = end.end() if end else len(data)
        first = last


def _word_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks as places in their own list of different words, -1 between pieces, with each word's count."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            for data in _chunks(batch.column("text").filter(pc.equal(batch.column("lang"), lang))):
                words, breaks = split_words(data)
                if len(words):
                    coded = words.dictionary_encode()
                    own = coded.indices.to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang]), pa.array([np.insert(own, breaks, -1)], pa.list_(pa.int32())),
                         pa.array([coded.dictionary.to_pylist()], pa.list_(pa.string())), pa.array([np.bincount(own)], pa.list_(pa.int64()))],
                        ["lang", "places", "words", "counts"],
                    )


def _renumber(chunk: pa.Table, numbers: pa.Table) -> pa.Table:
    """A chunk's places replaced by the numbers that they have in the whole corpus, -1 where there is none."""
    if not chunk.num_rows or not numbers.num_rows:
        return pa.table({"numbers": pa.array([], pa.list_(pa.int64()))})
    places = chunk.column("places").combine_chunks().flatten().to_numpy()
    at = numbers.column("place").to_numpy()
    known = np.full(max(places.max(), at.max()) + 2, -1)
    known[at] = numbers.column("number").to_numpy()
    known[-1] = -1
    found = known[places]
    return pa.table({"numbers": pa.array([found[np.r_[True, (found[1:] >= 0) | (found[:-1] >= 0)]]], pa.list_(pa.int64()))})


def _neighbours(numbers: np.ndarray) -> np.ndarray:
    """Places whose number and the next one both stand for something."""
    return np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0))


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.column("numbers"):
            numbers = row.values.to_numpy()
            at = _neighbours(numbers)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in count_pairs(numbers[at], numbers[at + 1])], ["first", "second", "n"])


def _slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A slot of the filter for every pair."""
    mixed = (first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _taken_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_slots(batch.column(0).to_numpy(), batch.column(1).to_numpy()) + 1)], ["slot"])


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the slots of all ``pairs`` set; other pairs may share them."""
    slots = pairs.select("first", "second").mapInArrow(_taken_slots, "slot bigint")
    blocks = slots.groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    taken = np.zeros(((1 << SLOT_BITS) // (8 * BLOCK_BYTES), BLOCK_BYTES), np.uint8)
    for r in blocks.collect():
        taken[r.block - 1] = np.frombuffer(r.bits, np.uint8)
    return taken.ravel()


def _pair_chunks(taken: np.ndarray):
    """Chunks of numbers as chunks of places in their own list of different pairs, without pairs that the filter leaves out."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column("numbers"):
                numbers = row.values.to_numpy()
                at = _neighbours(numbers)
                slots = _slots(numbers[at], numbers[at + 1])
                at = at[taken[slots >> 3] >> (slots & 7) & 1 == 1]
                if len(at):
                    first, second = numbers[at], numbers[at + 1]
                    order = np.lexsort((second, first))
                    new = np.r_[True, (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)]
                    places = np.full(len(numbers), -1, np.int32)
                    places[at[order]] = np.cumsum(new) - 1
                    lists = [pa.array([x], pa.list_(pa.int64())) for x in (first[order][new], second[order][new])]
                    yield pa.RecordBatch.from_arrays([pa.array([places], pa.list_(pa.int32())), *lists], ["places", "first", "second"])

    return scan


def _in_numbers(chunks: DataFrame, entries: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """``chunks`` with every place replaced by the number that ``known`` gives to its entry.

    A chunk meets the numbers of its own entries alone, so no task holds the whole list.
    """
    own = entries.join(known, key).select(F.col("chunk").alias("of_chunk"), "place", "number")
    both = chunks.select("chunk", "places").groupBy("chunk").cogroup(own.groupBy("of_chunk"))
    return stored(both.applyInArrow(_renumber, "numbers array<bigint>"), "numbered-chunks")


def _frequent_pairs(chunks: DataFrame, least: int) -> DataFrame:
    counts = chunks.mapInArrow(_pair_counts, "first bigint, second bigint, n bigint").groupBy("first", "second").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least)


def _score(whole: str, left: str, right: str) -> str:
    wide = [f"cast({c} as decimal(19, 0))" for c in (whole, left, right)]
    return f"1000000 * ({wide[0]} * {wide[0]}) div ({wide[1]} * {wide[2]})"


def phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, limit: int = LIMIT) -> DataFrame:
    """Every language's ``limit`` best phrases of two or three words that occur ``least`` times or more.

    Words are what stands between white space, punctuation and line ends, with A-Z in
    lower case; phrases don't cross punctuation or line ends. Cutting a phrase in two
    gives a score, a million times the square of its count over the product of both
    parts' counts, rounded down; the lowest of the cuts counts, the earliest of equal ones. Phrases that mostly occur inside one longer phrase are left out. Returns
    ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of both parts), ``n`` (all words of the language) and ``score``; ties go
    to the more frequent, then to the smaller phrase. Null and empty texts have no words.
    All counts are exact.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    chunks = rows.mapInArrow(_word_chunks, "lang string, places array<int>, words array<string>, counts array<bigint>")
    chunks = stored(chunks.withColumn("chunk", F.monotonically_increasing_id()), "word-chunks")
    entries = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry"))
    entries = entries.select("chunk", "lang", "place", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"))
    counts = entries.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    sizes = chunks.select("lang", F.aggregate("counts", F.lit(0).cast("bigint"), lambda x, y: x + y).alias("n")).groupBy("lang").agg(F.sum("n").alias("n"))
    words = numbered(counts.where(F.col("n") >= least), F.col("n").desc(), "lang", "word", name="number")

    in_words = _in_numbers(chunks, entries, words, ["lang", "word"])
    pairs = numbered(_frequent_pairs(in_words, least), F.col("n").desc(), "first", "second", name="number")
    pair_chunks = in_words.mapInArrow(_pair_chunks(pair_filter(pairs)), "places array<int>, first array<bigint>, second array<bigint>")
    pair_chunks = stored(pair_chunks.withColumn("chunk", F.monotonically_increasing_id()), "pair-chunks")
    pair_entries = pair_chunks.select("chunk", F.posexplode(F.arrays_zip("first", "second")).alias("place", "pair")).select("chunk", "place", "pair.*")
    triples = stored(_frequent_pairs(_in_numbers(pair_chunks, pair_entries, pairs, ["first", "second"]), least), "triples")

    left = words.select(F.col("number").alias("first"), "lang", F.col("word").alias("left_word"), F.col("n").alias("l"))
    right = words.select(F.col("number").alias("second"), F.col("word").alias("right_word"), F.col("n").alias("r"))
    two = stored(
        pairs.join(left, "first").join(right, "second")
        .select("number", "lang", F.concat_ws(" ", "left_word", "right_word").alias("phrase"), "right_word", F.col("n").alias("a"), "l", "r"), "pairs"
    )
    longest = triples.select(F.explode(F.array("first", "second")).alias("number"), "n").groupBy("number").agg(F.max("n").alias("longest"))
    apart = two.join(longest, "number", "left").where(f"longest is null or 100 * longest < {INSIDE_PCT} * a")
    start = two.select(F.col("number").alias("first"), "lang", "phrase", F.col("l").alias("l1"), F.col("a").alias("l2"))
    end = two.select(F.col("number").alias("second"), "right_word", F.col("a").alias("r1"), F.col("r").alias("r2"))
    three = triples.join(start, "first").join(end, "second").withColumn(
        "cut", F.expr(f"least(struct({_score('n', 'l1', 'r1')} as score, 1 as k, l1 as l, r1 as r), struct({_score('n', 'l2', 'r2')} as score, 2 as k, l2 as l, r2 as r))")
    )
    found = apart.select("lang", "phrase", "a", "l", "r", F.expr(_score("a", "l", "r")).alias("score")).unionByName(
        three.select("lang", F.concat_ws(" ", "phrase", "right_word").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    )
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return ranked.join(F.broadcast(sizes), "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
