"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has one bit per position of its shingles' 64-bit hashes, set where
over half of the hashes set it. Fingerprints that differ in at most four bits are
linked. Candidates come from a perfect Golay code: the 64 bits are cut into three
segments, and each segment is decoded, as it is and with each single bit flipped,
to the codewords near it. Segments that differ in at most two bits share a
codeword. Four differing bits leave at least two segments with two or fewer, so
linked fingerprints share a key made of two segments' codewords, and no link is
missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.links import compare_in_buckets, components, spanning
from ridelens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
#: Bits of the three segments, and of a Golay codeword and its message.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
CODE_BITS, MESSAGE_BITS = 23, 12
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 if it has no words.

    Letters A-Z are lower-cased, words are runs without ASCII white space, and
    repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.r_[0, ends + 1]
    ends = np.r_[ends, len(joined)]
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), last.tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        ones += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _syndrome(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for shift in range(MESSAGE_BITS - 1, -1, -1):
        rest ^= np.where(rest >> (CODE_BITS - MESSAGE_BITS + shift) & 1, GENERATOR << shift, 0)
    return rest


def _errors_by_syndrome() -> np.ndarray:
    """Each of the 2,048 syndromes belongs to exactly one pattern of at most three flipped bits."""
    one = 1 << np.arange(CODE_BITS)
    sums = [0]
    for _ in range(3):
        sums = np.unique(np.bitwise_xor.outer(np.r_[0, one], sums))
    table = np.zeros(1 << (CODE_BITS - MESSAGE_BITS), np.int64)
    table[_syndrome(sums)] = sums
    return table


ERRORS = _errors_by_syndrome()


def near_codewords(segments: np.ndarray) -> np.ndarray:
    """Per segment, the messages of the codewords nearest to it and to its 23 single-bit variants."""
    variants = segments[:, None] ^ np.r_[0, 1 << np.arange(CODE_BITS)][None, :]
    return (variants ^ ERRORS[_syndrome(variants)]) >> (CODE_BITS - MESSAGE_BITS)


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``prints`` and their distinct keys, each made of two segments' codewords."""
    near = [np.sort(near_codewords(((prints >> np.uint64(a)) & np.uint64((1 << n) - 1)).astype(np.int64)), axis=1) for a, n in SEGMENTS]
    fresh = [np.c_[np.ones(len(x), bool), x[:, 1:] != x[:, :-1]] for x in near]
    at, keys = [], []
    for k, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        row, p, q = np.nonzero(fresh[i][:, :, None] & fresh[j][:, None, :])
        at.append(row)
        keys.append((k << 2 * MESSAGE_BITS) | (near[i][row, p] << MESSAGE_BITS) | near[j][row, q])
    return np.concatenate(at), np.concatenate(keys)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for at in range(0, len(prints), 2000):
            part = prints[at:at + 2000]
            rows, keys = bucket_keys(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], ["bucket", "print"])


def _close(most_bits: int):
    """Compares fingerprints of a bucket; returns links enough to connect all that are linked."""

    def compare(left: pa.Table, right: pa.Table | None) -> pa.RecordBatch:
        x = left.column("print").to_numpy()
        y = x if right is None else right.column("print").to_numpy()
        a, b = [], []
        for at in range(0, len(x), 256):
            rows, cols = np.nonzero(np.bitwise_count(x[at:at + 256, None].view(np.uint64) ^ y[None, :].view(np.uint64)) <= most_bits)
            keep = x[at + rows] < y[cols] if right is None else x[at + rows] != y[cols]
            a.append(x[at + rows[keep]])
            b.append(y[cols[keep]])
        a, b = spanning(np.concatenate(a), np.concatenate(b))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return compare


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
    shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
) -> DataFrame:
    """Fingerprint and group of every document, as ``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. A null or empty text has the fingerprint zero and links like any
    other. Repeated rows are returned as often as they occur; a null id is no
    candidate for the smallest, and a group of null ids alone has a null
    ``component_id``. ``most_bits`` is at most 4, beyond which links could be missed.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must lie between 0 and {MOST_BITS}")
    ensure_checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("bigint")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    prints = docs.select(F.col(doc_id).alias("doc_id"), signed(F.col(text)).alias("print")).checkpoint()
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    keyed = classes.select("print").mapInArrow(_with_keys, "bucket bigint, print bigint")
    links = compare_in_buckets(keyed, _close(most_bits), "a bigint, b bigint").distinct()
    grouped = components(links)
    joined = classes.join(grouped, classes["print"] == grouped["id"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
