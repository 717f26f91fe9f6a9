"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie. Where a word leaves the trie, the longest tokens matched so
far are popped and the rest of the match continues at another node; both the node and
the number of popped tokens are computed once per trie node. Counting then takes time
in proportion to the word's length.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "</w>"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words that a Python worker remembers.
CACHE_WORDS = 1_000_000


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + k) for k, b in enumerate(rest)}


class PieceCounter:
    """Counts the longest-match tokens of a word.

    ``vocabulary`` holds tokens over the characters of ``byte_characters``; those that
    end a word carry the mark ``</w>``. A word that no tokens cover counts as one.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        tokens = set()
        for token in (*vocabulary, END):
            node = 0
            for c in [*token.removesuffix(END), *([END] if token.endswith(END) else [])]:
                node = self.next[node].setdefault(c, len(self.next))
                if node == len(self.next):
                    self.next.append({})
            tokens.add(node)
        bare = self.next[0][END]  # what is left if the last token doesn't take the mark; it counts for nothing
        self.fail: list[int] = [-1] * len(self.next)
        self.pops = [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for c, node in self.next[parent].items():
                    below.append(node)
                    if node in tokens:
                        self.fail[node], self.pops[node] = 0, int(node != bare)
                        continue
                    at, popped = self.fail[parent], self.pops[parent]
                    while at >= 0 and c not in self.next[at]:
                        popped += self.pops[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[node], self.pops[node] = self.next[at][c], popped
            level = below

    def count(self, word: str) -> int:
        node = total = 0
        for c in [*word, END]:
            while c not in self.next[node]:
                total += self.pops[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.next[node][c]
        while node:
            total += self.pops[node]
            node = self.fail[node]
            if node < 0:
                return 1
        return total


_COUNTERS: dict[str, tuple[PieceCounter, dict[str, tuple[int, int]]]] = {}
_CHARACTERS = byte_characters()


def _counted(counter: PieceCounter, text: str) -> tuple[int, int]:
    """Words and tokens of a text without white space."""
    words = WORDS.findall(text)
    return len(words), sum(counter.count("".join(map(_CHARACTERS.__getitem__, w.encode("utf-8", "replace")))) for w in words)


def _scan(path: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _COUNTERS:
            with open(path, encoding="utf-8") as file:
                _COUNTERS[path] = PieceCounter(json.load(file)["model"]["vocab"]), {}
        counter, known = _COUNTERS[path]
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(part.column("text"), "")))
                coded = lists.flatten().dictionary_encode()
                different = coded.dictionary.to_pylist()
                if len(known) > CACHE_WORDS:
                    known.clear()
                known.update((w, _counted(counter, w)) for w in different if w not in known)
                each = np.array([known[w] for w in different], np.int64).reshape(-1, 2)[coded.indices.to_numpy()]
                sums = np.r_[np.zeros((1, 2), np.int64), np.cumsum(each, axis=0)][lists.offsets.to_numpy()]
                words, tokens = np.diff(sums, axis=0).T
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words), pa.array(tokens)], ["doc_id", "n_words", "n_tokens"])

    return scan


def token_counts(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Words and longest-match tokens of every whole text: ``doc_id``, ``n_words`` and ``n_tokens``.

    ``vocabulary`` is the path of a ``tokenizers`` file whose word-ending tokens carry
    ``</w>``. Texts are lower-cased; letters, single digits and other signs make words
    of their own. Null and empty texts have no tokens. One row per row of ``docs``.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_scan(vocabulary), "doc_id bigint, n_words bigint, n_tokens bigint")
