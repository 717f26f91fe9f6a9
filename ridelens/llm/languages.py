"""Telling languages apart by the letter sequences that texts share.

Two texts are alike when they share many n-grams of letters, of one to three letters at
once, however often each occurs (a blended spectrum presence kernel). A text counts
window by window, so the language that most of it is in outweighs a quotation. A bounded sample
of labelled texts, the landmarks, stands for the training data: ridge regression on the
likeness to the landmarks gives every language a score (the Nyström approximation of
kernel ridge regression, one language against the rest).
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longest n-grams compared.
LETTERS = 3
#: About so many texts, shared out evenly among the languages, are landmarks and are learned from.
LANDMARKS = 256
TRAINING_ROWS = 4096
PENALTY = 1e-3
UNKNOWN = "und"
ANY_LETTER = r"\p{L}"
#: Letters whose n-grams count once together, and characters looked at at once.
WINDOW = 256
BLOCK_CHARACTERS = 1 << 18
#: An n-gram is a number with 21 bits a letter, as code points need.
BITS = 21


@functools.cache
def letter_codes() -> np.ndarray:
    """The lower-case code point of every letter, and 0 for all other characters."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)], np.int64)


def blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """The texts in blocks of bounded size, long ones cut, each with the places of its parts in ``texts``."""
    owners, parts, size = [], [], 0
    for owner, text in enumerate(texts):
        for at in range(0, len(text), BLOCK_CHARACTERS):
            part = text[at:at + BLOCK_CHARACTERS]
            if parts and size + len(part) > BLOCK_CHARACTERS:
                yield np.array(owners), parts
                owners, parts, size = [], [], 0
            owners.append(owner)
            parts.append(part)
            size += len(part)
    if parts:
        yield np.array(owners), parts


def n_grams(parts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The part that each window belongs to, and for every length the windows and numbers of all n-grams of letters.

    Any run of other characters counts as one space, and so does the end of a part.
    """
    codes = letter_codes()[np.frombuffer((" ".join(parts) + " ").encode("utf-32-le", "replace"), np.uint32)]
    part = np.repeat(np.arange(len(parts)), [len(p) + 1 for p in parts])
    kept = np.r_[True, ((codes[1:] | codes[:-1]) != 0) | (part[1:] != part[:-1])]
    codes, part = codes[kept], part[kept]
    starts = np.searchsorted(part, np.arange(len(parts)))
    first = (np.arange(len(part)) - starts[part]) % WINDOW == 0
    window = np.cumsum(first) - 1
    found, grams = [(window[codes != 0], codes[codes != 0])], codes
    for letters in range(1, LETTERS):
        grams = (grams[:-1] << BITS) | codes[letters:]
        whole = part[letters:] == part[:-letters]
        found.append((window[:-letters][whole], grams[whole]))
    return part[first], found


def likeness(texts: list[str], known: pd.Index, to: np.ndarray) -> np.ndarray:
    """Every text's n-grams times the matrix ``to``, which has a row for every ``known`` n-gram.

    The presence of n-grams in each window is scaled to length 1, so that long windows
    aren't like everything, and the windows of a text are averaged.
    """
    total, weight = np.zeros((len(texts), to.shape[1])), np.zeros(len(texts))
    for owners, parts in blocks(texts):
        part, found = n_grams(parts)
        held = np.zeros((len(part), len(known)), np.float32)
        for window, grams in found:
            at = known.get_indexer(grams)
            held[window[at >= 0], at[at >= 0]] = 1
        size = np.bincount(found[0][0], minlength=len(part))
        length = np.sqrt(np.maximum(held @ np.ones(len(known), np.float32), 1))
        np.add.at(total, owners[part], (held @ to) * (size / length)[:, None])
        np.add.at(weight, owners[part], size)
    return total / np.maximum(weight, 1)[:, None]


def scaled(rows: np.ndarray) -> np.ndarray:
    """Presence rows at length 1."""
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True, dtype=np.float32), 1))


@dataclass
class LanguageModel:
    """Which of the ``known`` n-grams each landmark has, and what likeness to it says for every language."""

    languages: list[str]
    known: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


def _distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch.column("text").to_pylist():
            found = [grams for _, parts in blocks([text]) for _, grams in n_grams(parts)[1]]
            yield pa.RecordBatch.from_arrays([pa.array([np.unique(np.concatenate(found))], pa.list_(pa.int64()))], ["grams"])


def _likeness(known: np.ndarray, landmarks: np.ndarray) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, marks = pd.Index(known), scaled(landmarks).T
        for batch in batches:
            alike = likeness(batch.column("text").to_pylist(), index, marks)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(list(alike), pa.list_(pa.float64()))], ["lang", "alike"])

    return compare


def fit_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", landmarks: int = LANDMARKS, training_rows: int = TRAINING_ROWS
) -> LanguageModel | None:
    """Learns from a sample of the rows of ``docs`` that have a language and a letter; None if there are none.

    The sample depends on the texts alone and takes each different text once, about
    equally many of every language. The driver gets the n-grams of the landmarks and
    the sample's likeness to them, never texts.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(F.col("lang").isNotNull() & F.col("text").rlike(ANY_LETTER))
    rows = rows.withColumn("place", F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40))
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.approx_count_distinct("place").alias("n")).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)

    def sample(size: int) -> DataFrame:
        """About ``size`` texts, the same first ones for every size; all those of rare languages."""
        wanted = max(1.0, size / len(languages))
        share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, 2.0 if sizes[lang] <= 2 * wanted else wanted / sizes[lang])])
        return rows.where(F.col("place") < share[F.col("lang")]).dropDuplicates(["lang", "place"]).select("lang", "text")

    chosen = [np.array(r.grams) for r in sample(landmarks).mapInArrow(_distinct_grams, "grams array<bigint>").collect()]
    known = np.unique(np.concatenate(chosen))
    marks = np.array([np.isin(known, grams) for grams in chosen])
    learned = sample(training_rows).mapInArrow(_likeness(known, marks), "lang string, alike array<double>").collect()
    alike = np.array([r.alike for r in learned], np.float64)
    own = np.array([[r.lang == x for x in languages] for r in learned], np.float64)
    # Likeness to the landmarks, in coordinates in which the landmarks' own likeness is the inner product.
    values, vectors = np.linalg.eigh((scaled(marks) @ scaled(marks).T).astype(np.float64))
    real = values > 1e-6 * values[-1]
    to_features = vectors[:, real] / np.sqrt(values[real])
    features = alike @ to_features
    ridge = features.T @ features + PENALTY * len(features) * np.eye(features.shape[1])
    weights = to_features @ np.linalg.solve(ridge, features.T @ own)
    return LanguageModel(languages, known, marks, weights.astype(np.float32))


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """The rows of ``docs`` with the likeliest language of their whole text and its score, from 0 to 1.

    The language is ``und`` and the score 0 where the text is null or has no letter, and
    everywhere if there was nothing to learn from. Columns named ``lang`` and ``score``
    are replaced.
    """
    if model is None:
        return docs.withColumn(lang, F.lit(UNKNOWN)).withColumn(score, F.lit(0.0))

    @F.pandas_udf("lang string, score double")
    def likeliest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, names = pd.Index(model.known), np.array(model.languages, object)
        weights = scaled(model.landmarks).T @ model.weights
        for series in texts:
            scores = likeness(series.fillna("").tolist(), known, weights)
            yield pd.DataFrame({"lang": names[scores.argmax(axis=1)], "score": scores.max(axis=1).clip(0, 1)})

    readable = F.coalesce(F.col(text).rlike(ANY_LETTER), F.lit(False))
    found = docs.withColumn("_found", F.struct(readable.alias("readable"), likeliest(F.col(text)).alias("of")))
    return (
        found.withColumn(lang, F.when(F.col("_found.readable"), F.col("_found.of.lang")).otherwise(UNKNOWN))
        .withColumn(score, F.when(F.col("_found.readable"), F.col("_found.of.score")).otherwise(0.0)).drop("_found")
    )
