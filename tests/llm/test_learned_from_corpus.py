"""Whitening, languages and phrases against brute force and held-out texts, with odd rows among the input."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelens.llm import languages, phrases, queries, whitening

# All texts and vectors below are made up for the tests.
SOUNDS = {"north": "ska bro vin dal hei und", "south": "lio ãna dor éma cai tu", None: "zz qq"}


def speech(rng, lang, words):
    sounds = SOUNDS[lang].split()
    return " ".join("".join(rng.choices(sounds, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    made = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))).astype(np.float32).tolist()
    made += [made[0]] * 20 + [[7e4, 1.0, -1.0, 0.0, 2.0]]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1e30] * 5, [1.0, 2.0], [1.0, 2.0]]
    rows = [(k, v, "x", 1) for k, v in enumerate(made + odd)] + [(None, made[1], "x", 1)]
    return made, spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component string, size int")


def test_whitened_vectors_match_exact_covariance(vectors):
    made, table = vectors
    got = whitening.whitened_vectors(table).collect()
    fixed = np.floor(256 * np.array(made, np.float64)).astype(np.int64)
    fit = np.unique(fixed, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    five = [r for r in got if r.n == n and r.vec_id is not None]
    assert len(five) == 4 * len(made) and sum(r.vec_id is None for r in got) == 4
    for r in five:
        x = fixed[r.vec_id]
        assert int(r.deviation) == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x, sums))
        expected = (x - sums / n) @ axes[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-5)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-6) and r.identity_error < 1e-6
    # Two equal vectors of length two are one vector without any variance.
    alone = [r for r in got if r.n == 1]
    assert len(alone) == 4 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in alone)


def test_no_vectors_give_no_rows(spark):
    assert whitening.whitened_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    known = [(lang, speech(rng, lang, rng.randint(5, 200))) for lang in ("north", "south") for _ in range(60)]
    odd = [(None, "unlabelled"), ("north", None), ("south", ""), ("north", " 12 \n")]
    model = languages.fit_languages(spark.createDataFrame(known + odd, "lang string, text string"))
    quoted = speech(rng, "north", 300) + " " + speech(rng, "south", 40)
    long = speech(rng, "south", 60_000)
    texts = [("north", speech(rng, "north", 20)), ("south", speech(rng, "south", 20)), ("north", quoted), ("south", long), ("und", None), ("und", "12 ?\n"), ("und", "")]
    rows = languages.with_language(spark.createDataFrame(texts, "expected string, text string"), model).collect()
    assert [r.lang_pred for r in rows] == [r.expected for r in rows]
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_is_unknown_without_labels(spark):
    docs = spark.createDataFrame([(None, "some words")], "lang string, text string")
    model = languages.fit_languages(docs)
    assert model is None
    assert languages.with_language(docs, model).select("lang_pred", "score").collect() == [("und", 0.0)]


def test_held_out_documents(spark):
    import zlib

    rows = spark.range(50).select(F.col("id").alias("doc_id")).withColumn("out", queries.held_out(3, 1)).collect()
    assert all(r.out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)


def test_pair_counts_match_brute_force(monkeypatch):
    monkeypatch.setattr(phrases, "DENSE_PAIRS", 200)
    monkeypatch.setattr(phrases, "SIDE", 8)
    rng = np.random.default_rng(2)
    first, second = (np.minimum(rng.geometric(0.1, 5000) ** 2, 1 << 40) for _ in range(2))
    got = {(a, b): n for a, b, n in zip(*map(np.ndarray.tolist, phrases.count_pairs(first, second)))}
    assert got == Counter(zip(first.tolist(), second.tolist()))


def expected_phrases(rows, least, limit):
    counts, size, found = {}, Counter(), []
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            size[lang or "und"] += len(words)
            own.update(tuple(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    for lang, own in counts.items():
        longest = Counter()
        for phrase, a in own.items():
            if len(phrase) == 3 and a >= least:
                for part in (phrase[:2], phrase[1:]):
                    longest[part] = max(longest[part], a)
        best = []
        for phrase, a in own.items():
            if len(phrase) > 1 and a >= least and 100 * longest[phrase] < 50 * a:
                score, k = min((1_000_000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
                best.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        found += [(lang, k, p.decode(), -a, l, r, size[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(best)[:limit], 1)]
    return sorted(found)


def test_chunks_end_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 20)
    texts = [None, "", "one two, three four five six seven eight. nine", "ten" * 20, "é. b"]
    chunks = list(phrases._chunks(pa.array(texts)))
    pieces = [piece for chunk in chunks for piece in re.split(rb"[.,\n]", chunk) if piece.strip()]
    assert len(chunks) > 3 and pieces == [p.encode() for t in texts for p in re.split(r"[.,]", t or "") if p]


def test_phrases_match_brute_force(spark):
    rng = random.Random(6)
    words = ["Oak", "élan", "a", "tin", "rope", "x*y", "sea", "Ä"]
    texts = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", "\n", "  "]) for _ in range(rng.randint(0, 80)))) for _ in range(120)]
    texts += [("en", None), ("fr", ""), ("en", "a a a a a a a a a a a a a a"), ("one", "word")] + [("en", "hot words stay together")] * 12
    docs = spark.createDataFrame(texts, "lang string, text string").withColumn("n", F.lit("x")).withColumn("chunk", F.lit(1))
    assert sorted(map(tuple, phrases.phrases(docs, limit=40).collect())) == expected_phrases(texts, 10, 40)
    assert phrases.phrases(docs.limit(0)).count() == 0
