"""Rows that share an id, or have none, never cost each other their text."""

import random

from ridelens.llm import quality, warc
from ridelens.llm.decontamination import without_leaks
from ridelens.llm.line_dedup import without_repeated_lines

# All texts below are made up for the tests.
PASSAGE = "the red fox runs over nine quiet hills before the old mill wakes at dawn"


def test_payloads_survive_pages_that_share_an_id(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "AAA"), (5, "u", "AAA"), (5, "u", "BBB")], "page_id bigint, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    found = warc.read_archives(spark, str(tmp_path / "archives"), payloads=True).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in found) == [
        (1, "response", None, b"AAA"), (5, "response", None, b"BBB"), (5, "revisit", 1, None)
    ]


def test_only_rows_with_a_leak_are_removed(spark):
    rng = random.Random(2)
    clean = [" ".join(rng.choices("oak tin sea rope élan wind".split(), k=40)) for _ in range(3)]
    rows = [(7, f"so {PASSAGE} again"), (7, clean[0]), (None, PASSAGE), (None, clean[1]), (None, None), (8, clean[2]), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string")
    kept = {tuple(r) for r in without_leaks(docs, benchmark).collect()}
    assert kept == {(7, clean[0]), (None, clean[1]), (None, None), (8, clean[2]), (9, "")}


def test_texts_that_share_an_id_stay_whole(spark):
    rows = [(1, "one and the same line", 5), (2, "one and the same line", 5), (2, "something else entirely", 5), (3, "one and the same line\nnew words", 5), (None, "one and the same line", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lines_removed int")
    cleaned = without_repeated_lines(docs).collect()
    assert sorted((r.doc_id or 0, r.text, r.lines_removed) for r in cleaned) == [
        (0, rows[4][1], 0), (1, rows[0][1], 0), (2, rows[1][1], 0), (2, rows[2][1], 0), (3, "new words", 1)
    ]


def test_equal_texts_score_the_share_of_good_ones(spark):
    docs = spark.createDataFrame([(k, "the same text") for k in range(20)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(20)], "doc_id bigint, quality int")
    score = quality.fit_quality_rules(docs, labels)
    assert {r.score for r in quality.score_quality(docs, score).collect()} == {0.25}
