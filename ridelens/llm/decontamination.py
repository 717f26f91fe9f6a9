"""Documents that hold passages of a benchmark, found by spaced seeds.

A seed is the hash of words at fixed places of a short span; the places between are
ignored, so a word substituted there doesn't hide the passage. Seeds of the benchmark
and of all documents are joined, and around each hit the two texts are compared word
by word. Everything is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from ridelens.session import stored

#: A leak is a window of so many words of which at most ``MOST_SUBSTITUTED`` differ from the benchmark.
WINDOW_WORDS = 13
MOST_SUBSTITUTED = 2
#: Word places of the seeds. Whichever two words of a window differ, one of the seeds fits between them.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 3, 6, 7, 8))
#: Seeds of the benchmark are broadcast up to this many (some 50 MB), and joined by a shuffle beyond.
BROADCAST_SEEDS = 100_000
#: Texts are cut into parts of so many words, which overlap by a window, so that no row grows with its text.
PART_WORDS = 1000


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.split(F.lower(F.col(text)), "[^\\p{L}\\p{N}]+")


def _parts(texts: DataFrame) -> DataFrame:
    """The ``words`` of each text in parts, with a window more on both sides.

    ``skipped`` words of the text come before a part's words, and its own places start at ``begin``.
    """

    def part(start: Column) -> Column:
        skipped = F.greatest(start - WINDOW_WORDS, F.lit(0))
        words = F.slice("words", skipped + 1, F.lit(PART_WORDS + 2 * WINDOW_WORDS))
        return F.struct(skipped.alias("skipped"), (start - skipped).alias("begin"), words.alias("words"))

    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(PART_WORDS))
    others = [c for c in texts.columns if c != "words"]
    return texts.select(*others, F.explode(F.transform(starts, part)).alias("part")).select(*others, "part.*")


def _seeds(parts: DataFrame) -> DataFrame:
    """A row per place and mask, with the seed's hash and the place ``at`` of its span among the part's words."""
    shortest = min(mask[-1] for mask in MASKS)
    last = F.greatest(F.least(F.col("begin") + PART_WORDS, F.size("words") - shortest) - 1, F.col("begin"))
    placed = parts.withColumn("at", F.explode(F.sequence(F.col("begin"), last)))
    hashes = [
        F.when(F.col("at") + mask[-1] < F.size("words"), F.xxhash64(F.lit(k), *[F.get("words", F.col("at") + p) for p in mask]))
        for k, mask in enumerate(MASKS)
    ]
    return placed.withColumn("seed", F.explode(F.array(*hashes))).where("seed is not null")


def _agreeing(words: str, at: str, other: str, other_at: str) -> Column:
    """Most agreeing words of a window that covers the seed; words beyond either text's end count as differing."""
    before = WINDOW_WORDS - 1 - min(mask[-1] for mask in MASKS)

    def same(k: Column) -> Column:
        place, other_place = F.col(at) + k, F.col(other_at) + k
        inside = (place >= 0) & (other_place >= 0)
        return F.when(inside & (F.get(words, place) == F.get(other, other_place)), 1).otherwise(0)

    flags = F.transform(F.sequence(F.lit(-before), F.lit(WINDOW_WORDS - 1)), same)
    windows = F.transform(
        F.sequence(F.lit(1), F.lit(before + 1)),
        lambda start: F.aggregate(F.slice(flags, start, F.lit(WINDOW_WORDS)), F.lit(0), lambda total, x: total + x),
    )
    return F.array_max(windows)


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Documents and the benchmark items they hold a passage of.

    Returns ``doc_id``, ``item_id``, ``agreeing_words`` (the most in one window of 13)
    and ``first_word`` (where the first hit starts). Case and punctuation don't count.
    Every such window is found. Null and empty texts hold nothing, and items of fewer
    than 11 words are too short to tell a leak from chance. Repeated rows give one row.
    """
    items = _seeds(_parts(benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_id).alias("item_id"), _words(item_text).alias("words"))))
    around = F.greatest(F.col("at") - WINDOW_WORDS, F.lit(0))
    seeds = stored(
        items.select("seed", "item_id", F.slice("words", around + 1, F.lit(2 * WINDOW_WORDS + 1)).alias("item_words"), (F.col("at") - around).alias("item_at")),
        "benchmark-seeds",
    )
    parts = _parts(docs.where(F.col(text).isNotNull()).select(F.col(doc_id).alias("doc_id"), _words(text).alias("words")))
    if seeds.count() <= BROADCAST_SEEDS:
        hits = _seeds(parts).join(F.broadcast(seeds), "seed")
    else:
        # Only seeds and places are shuffled; the words of a part join its hits, which equal parts share.
        parts = parts.withColumn("part1", F.xxhash64("begin", "words")).withColumn("part2", F.xxhash64(F.lit(1), "begin", "words"))
        places = _seeds(parts).select("seed", "part1", "part2", "at")
        hits = parts.join(places.join(seeds, "seed").drop("seed").distinct(), ["part1", "part2"])
    enough = WINDOW_WORDS - MOST_SUBSTITUTED
    # The comparison stays above the join, whose row-by-row part then runs as compiled code.
    return (
        hits.select("doc_id", "item_id", (F.col("skipped") + F.col("at")).alias("place"), _agreeing("words", "at", "item_words", "item_at").alias("agreeing"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("agreeing").alias("agreeing_words"), F.min(F.when(F.col("agreeing") >= enough, F.col("place"))).alias("first_word"))
        .where(F.col("agreeing_words") >= enough)
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark, as they are.

    Each row's own text decides, whatever its id; equal texts are looked at once.
    """
    texts = docs.select(F.xxhash64(text).alias("_hash1"), F.xxhash64(F.lit(1), text).alias("_hash2"), F.col(text).alias("text"))
    texts = texts.select(F.struct("_hash1", "_hash2").alias("key"), "text")
    leaks = benchmark_leaks(texts, benchmark, "key").select("doc_id._hash1", "doc_id._hash2").distinct()
    own = (F.xxhash64(docs[text]) == leaks["_hash1"]) & (F.xxhash64(F.lit(1), docs[text]) == leaks["_hash2"])
    return docs.join(leaks, own, "left_anti")
