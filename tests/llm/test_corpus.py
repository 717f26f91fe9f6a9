"""Corpus operators against brute force, exact round trips and held-out labels, with odd rows among the input."""

import base64
import hashlib
import json
import os
import random
import zlib

import numpy as np
import pytest
import xxhash

from ridelens.llm import fingerprints, licences, main_text, packing, quality, vectors, warc, wordpieces
from ridelens.llm.decontamination import benchmark_leaks, without_leaks
from ridelens.llm.line_dedup import repeated_lines, without_repeated_lines

# All texts below are made up for the tests.
WORDS = [a + b for a in "ba ko mi ru te so la".split() for b in "ne ti vo da gu shi".split()]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Texts with copies, near copies, repeated lines, and null, empty, blank and long ones."""
    rng = random.Random(5)
    found = [None, "", " \n ", "one", sentence(rng, 9000)]
    for _ in range(40):
        lines = [sentence(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 6))]
        found += ["\n".join(lines)] * rng.choice([1, 1, 3])
        changed = " ".join(lines).split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        found.append("\n".join([" ".join(changed), *lines[1:]]))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with ids, and columns whose names the operators use themselves."""
    rows = [(k, t, "x", 1, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, print string, component int, word string")


def components(n, linked):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(n)]


def test_near_codewords_are_shared_up_to_two_flipped_bits():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 1 << 23, 300)
    flips = np.array([sum(1 << int(b) for b in rng.choice(23, 2, replace=False)) for _ in x])
    for a, b in zip(fingerprints.near_codewords(x), fingerprints.near_codewords(x ^ flips)):
        assert set(a) & set(b)


def test_near_duplicates_match_brute_force(docs, texts):
    def expected(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0

    prints = [expected(t) for t in texts]
    pairs = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    got = sorted(map(tuple, fingerprints.near_duplicates(docs).collect()))
    assert got == [(k, f"{p:016x}", c) for k, (p, c) in enumerate(zip(prints, components(len(prints), pairs)))]


def test_repeated_lines_match_brute_force(docs, texts):
    sets = [(k, n, set(line.split())) for k, t in enumerate(texts) for n, line in enumerate((t or "").split("\n"))]
    sets = [x for x in sets if x[2]]
    expected = {x[:2] for k, x in enumerate(sets) if any(len(x[2] & y[2]) >= 0.8 * len(x[2] | y[2]) - 1e-9 for y in sets[:k])}
    assert {(r.doc_id, r.line_no) for r in repeated_lines(docs).collect()} == expected
    cleaned = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    for k, text in enumerate(texts):
        kept = text and "\n".join(line for n, line in enumerate(text.split("\n")) if (k, n) not in expected)
        assert cleaned[k].text == kept


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    from corpus_pipeline import drop_near_duplicates

    rng = random.Random(11)
    first, second, third = (sentence(rng, 80) for _ in range(3))
    rows = [(1, first), (1, first), (None, first), (2, first), (2, second), (None, third), (None, third)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert len(kept) == 3 and {tuple(r) for r in kept} == {(1, first), (2, second), (None, third)}


def test_leaks_are_found_through_substitutions(spark):
    rng = random.Random(3)
    items = [(k, sentence(rng, 30)) for k in range(20)] + [(98, None), (99, "too short")]
    rows, expected = [(900, None), (901, ""), (902, sentence(rng, 200))], set()
    for k, text in items[:20]:
        words = text.split()[5:18]
        for at in rng.sample(range(13), k % 5):
            words[at] = "other"
        rows.append((k, f"{sentence(rng, 20)}. {' '.join(words).upper()}, {sentence(rng, 20)}"))
        if k % 5 <= 2:
            expected.add((k, k))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()} == expected
    assert {r.doc_id for r in without_leaks(docs, benchmark).collect()} == {r[0] for r in rows} - {d for d, _ in expected}


def test_packing_is_an_exact_and_tight_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    pieces = packing.packed_documents(docs, path).collect()
    sequences, by_doc = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        by_doc.setdefault(p.doc_id, []).append(p)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        found = sorted(by_doc[k], key=lambda p: p.piece)
        assert sum(p.length for p in found) == len(ids) and all(p.length == 2048 for p in found[1:])
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in found)
    assert len(sequences) <= -(-sum(p.length for p in pieces) // 2048) + 1


def test_longest_match_counts_equal_built_pieces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    counter, rng = wordpieces.PieceCounter(vocabulary), random.Random(2)
    for _ in range(2000):
        rest, n = [*(rng.choice("etaoinshr") for _ in range(rng.randint(1, 12))), wordpieces.END], 0
        word = "".join(rest[:-1])
        while rest and rest != [wordpieces.END]:
            size = next(k for k in range(len(rest), 0, -1) if "".join(rest[:k]) in vocabulary)
            rest, n = rest[size:], n + 1
        assert counter.count(word) == n
    assert wordpieces.PieceCounter(["a", "b</w>"]).count("xyz") == 1


def test_archives_read_back_whatever_pages_hold(spark):
    fake = warc.MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = ["same", None, "x" + warc.MAGIC + "y", fake * 3 + "end", "same", "", "é" * 40, warc.MAGIC * 2]
    pages = spark.createDataFrame([(k, None if k % 3 else "http://ü/\r\n", h) for k, h in enumerate(html)], "page_id bigint, url string, html string")
    from ridelens.session import fresh_dir

    path = fresh_dir(spark, "test-archives")
    warc.write_archives(pages.coalesce(2), path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
        payloads = {r.page_id: r.payload for r in warc.read_archives(spark, path, payloads=True).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got) == list(range(len(html)))
    for k, h in enumerate(html):
        raw = (h or "").encode()
        first = next(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert got[k].payload_bytes == len(raw)
        assert got[k].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (got[k].record_type, got[k].refers_to) == (("response", None) if first == k else ("revisit", first))
        assert payloads[k] is None if first != k else bytes(payloads[k]) == raw


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 8)
        leans = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 1.5)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(labels):
            wrong = sum(abs(x) for x, kept in zip(leans, labels) if kept != (x > 0))
            return wrong + sum(w for a, b, w in edges if labels[a] != labels[b])

        best = min(cost([bool(m >> k & 1) for k in range(n)]) for m in range(1 << n))
        assert cost(main_text.minimum_cut(leans, edges)) == pytest.approx(best)


def test_main_text_leaves_out_what_surrounds_an_article():
    page = """<html><head><title>T</title><body><nav><a href=/>Home</a></nav><article><header><h1>Fish &amp; chips</h1></header>
    <p>The first  paragraph says<br>something about fish.<p>Short.<aside>Subscribe to our daily letter of news now.</aside>
    <p>The last paragraph says something about chips.</article><div id="comments"><p>I liked this article about fish a lot.</p></div>
    <footer>&copy; us</footer><script>var a = "<p>no</p>";</script>"""
    expected = ["Fish & chips", "The first paragraph says something about fish.", "Short.", "The last paragraph says something about chips."]
    assert main_text.extract(page) == "\n\n".join(expected)
    assert main_text.extract(None) == main_text.extract("") == main_text.extract("<nav>menu</nav>") == ""


@pytest.mark.parametrize("frame", [
    "<div class='content has-sidebar'>{}</div>", "<article class='post category-legal'>{}</article>", "<form id='aspnetForm'>{}</form>",
    "<div class='sidebar'><article>{}</article></div>", "<div id='overlay'>{}</div>",
])
def test_main_text_survives_marks_on_the_frame_of_a_page(frame):
    rng = random.Random(7)
    article = [sentence(rng, n) + "." for n in (30, 12, 45, 25, 40)]
    comments = "".join(f"<p>{sentence(rng, 12)}.</p>" for _ in range(4))
    inside = "<nav><a href=/>Home</a></nav>" + "".join(f"<p>{p}</p>" for p in article) + f"<div id=comments>{comments}</div><footer>All rights reserved.</footer>"
    assert main_text.extract(f"<body>{frame.format(inside)}</body>") == "\n\n".join(article)


def test_vectors_link_as_brute_force_does(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 16))
    points = [c + rng.normal(size=16) * 0.05 for c in centres for _ in range(8)]
    rows = [(k, [float(x) for x in p], k % 2) for k, p in enumerate(points)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [1.0, None], 0), (905, [], 0)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    unit = np.array(points, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= vectors.SIMILARITY) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    np.fill_diagonal(close, False)
    found = sum(got[k].n_links for k in range(len(points)))
    assert 0.9 * close.sum() <= found <= close.sum() and all(got[k].n_links <= close[k].sum() for k in range(len(points)))
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(900, 906))


def test_vectors_of_one_crowded_list_are_all_compared(spark):
    rng = np.random.default_rng(9)
    around = np.eye(1, 8)[0] + rng.normal(size=(4500, 8)) * 0.0001
    rows = [(k, [float(x) for x in p], 1) for k, p in enumerate([*around, *around[:1].repeat(5000, axis=0)])]
    # Vectors of another label become the pivots, so that the close ones all share a list.
    others = [(10000 + k, [float(x) for x in p], 2) for k, p in enumerate(rng.normal(size=(600, 8)))]
    table = spark.createDataFrame(rows + others, "vec_id bigint, embedding array<float>, label int")
    got = vectors.near_vectors(table).where("vec_id < 10000").collect()
    assert len(got) == len(rows) and all((r.n_links, r.component_id) == (len(rows) - 1, 0) for r in got)


def test_vectors_of_rare_lengths_are_linked_in_large_tables(spark):
    rng = np.random.default_rng(10)
    rows = [(k, [float(x) for x in p], 1) for k, p in enumerate(rng.normal(size=(3 * vectors.SAMPLE, 8)))]
    first = len(rows)
    for size in range(9, 29):
        point = [float(x) for x in rng.normal(size=size)]
        rows += [(len(rows), point, 1), (len(rows) + 1, [point[0] + 0.001, *point[1:]], 1)]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"), similarity=0.999)
    rare = {r.vec_id: (r.n_links, r.component_id) for r in got.where(f"vec_id >= {first}").collect()}
    assert rare == {k: (1, k - (k - first) % 2) for k in range(first, len(rows))}


def test_quality_rules_hold_on_documents_they_never_saw(spark):
    rng = random.Random(6)
    good = [(k, sentence(rng, 60).capitalize() + ".", 1) for k in range(300)]
    bad = [(k, " ".join(w + "###" for w in sentence(rng, 60).split()), 0) for k in range(300, 600)]
    docs = spark.createDataFrame([*good, *bad, (700, None, 0), (701, "", 0)], "doc_id bigint, text string, truth int")
    labels = docs.where("doc_id % 3 = 0 and doc_id < 700").selectExpr("doc_id", "truth as quality")
    score = quality.fit_quality_rules(docs, labels)
    got = quality.score_quality(docs, score).collect()
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 602
    assert np.mean([(r.score >= 0.7) == r.truth for r in got if r.doc_id < 700 and r.doc_id % 3]) > 0.98
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality_rules(docs, labels.limit(0))).collect()} == {0.5}


def test_licences_are_named_by_the_closest_template(spark):
    mit = licences.TEMPLATES[0][1].replace("authors", "writers")
    rows = [(1, f"Notes\n\n{mit}\n\nMore"), (2, "so it is\nLicensed under CC BY-NC 4.0."), (3, "No license here."), (4, None), (5, "")]
    got = licences.licence_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.licence) for r in got} == {(1, "MIT"), (2, "CC-BY-NC-4.0")}


def test_licences_are_found_anywhere_in_a_document(spark):
    texts = dict(reversed(licences.TEMPLATES))
    rng = random.Random(12)
    around = lambda words, n=40: f"{sentence(rng, n)}\n\n{words}\n\n{sentence(rng, n)}"
    mit = licences.TEMPLATES[0][1].replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    longer = mit.replace("conditions:", "conditions, " + sentence(rng, 12) + ":")
    header = next(words for name, words in licences.TEMPLATES if name == "GPL-2.0-or-later")
    full = licences.TEMPLATES[-5][1]
    cases = [
        (around(mit), "MIT", 1), (around(longer), "MIT", 1), ("Foo is released under the MIT License.", "MIT", 1), (around(around(mit) + mit), "MIT", 2),
        (around(header), "GPL-2.0-or-later", 1), (around(full), "GPL-2.0-only", 1), (around(texts["ISC"].replace(". ", ".\n\n")), "ISC", 1),
        (around(licences._BSD_2 + "\n\n" + licences._BSD_END), "BSD-2-Clause", 1),
    ]
    table = spark.createDataFrame([(k, c[0]) for k, c in enumerate(cases)], "doc_id bigint, text string")
    got = {(r.doc_id, r.licence, r.n_passages) for r in licences.licence_passages(table).collect()}
    assert got == {(k, *c[1:]) for k, c in enumerate(cases)}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    tokenizers = os.environ["TOKENIZER_DIR"]
    assert fingerprints.near_duplicates(none).count() == 0
    assert repeated_lines(none).count() == 0
    assert packing.packed_documents(none, os.path.join(tokenizers, "byte_bpe_50k.json")).count() == 0
    assert wordpieces.token_counts(none, os.path.join(tokenizers, "word_bpe_49k.json")).count() == 0
    assert licences.licence_passages(none).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
    assert benchmark_leaks(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
