"""Operators on texts far longer than usual, and against brute force on small ones."""

import random
import re
import time

import pytest

from ridelens.llm import decontamination, licences, main_text


def same_window(words, other):
    """Most agreeing words in windows of 13 that lie anywhere over both texts, and where they agree."""
    best = 0
    for shift in range(-len(other), len(words)):
        flags = [0 <= k - shift < len(other) and words[k] == other[k - shift] for k in range(len(words))] + [False] * 12
        best = max([best, *(sum(flags[k:k + 13]) for k in range(len(words)))])
    return best


@pytest.mark.parametrize("broadcast_seeds", [0, 100_000])
def test_leaks_match_brute_force_in_parts_of_texts(spark, monkeypatch, broadcast_seeds):
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", broadcast_seeds)
    monkeypatch.setattr(decontamination, "PART_WORDS", 20)
    rng = random.Random(4)
    items = [[f"w{rng.randint(0, 30)}" for _ in range(rng.choice([9, 14, 30, 50]))] for _ in range(8)]
    docs = [[], ["w1"]]
    for k in range(40):
        item = items[k % 8]
        start = rng.randrange(len(item))
        words = [f"x{rng.randint(0, 99)}" for _ in range(rng.randint(0, 45))] + item[start:start + rng.randint(9, 20)] + ["y"] * rng.randint(0, 30)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "z"
        docs.append(words)
    docs += docs[:6]
    table = spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)] + [(99, None)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.agreeing_words for r in decontamination.benchmark_leaks(table, benchmark).collect()}
    want = {(k, n): same_window(d, i) for k, d in enumerate(docs) for n, i in enumerate(items)}
    assert got == {pair: n for pair, n in want.items() if n >= 11}


def test_leaks_in_very_long_texts(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", 0)
    passage = " ".join(f"p{k}" for k in range(40))
    long = " ".join(f"w{k}" for k in range(99_000))
    docs = spark.createDataFrame([(1, f"{long} {passage} {long}"), (2, long)], "doc_id bigint, text string")
    got = decontamination.benchmark_leaks(docs, spark.createDataFrame([(7, passage)], "item_id bigint, text string")).collect()
    assert [(r.doc_id, r.item_id, r.agreeing_words, r.first_word) for r in got] == [(1, 7, 13, 99_000)]


def test_many_licences_in_one_document(spark):
    mit = licences.TEMPLATES[0][1]
    text = "\n\n".join(f"Library number {k} by its authors, whose notice follows.\n{mit}" for k in range(300))
    got = licences.licence_passages(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).collect()
    assert [(r.doc_id, r.licence, r.similarity, r.n_passages) for r in got] == [(1, "MIT", 1.0, 300)]


def test_pages_with_many_unclosed_elements():
    text = "This sentence belongs to an article about rivers and their long way to the sea."
    start = time.monotonic()
    for unit in ("<div>", "<i>", "<p><b>"):
        assert re.sub(r"\s+", " ", main_text.extract(f"<article>{unit * 50_000}<p>{text}</p>")) == text
    assert time.monotonic() - start < 60
