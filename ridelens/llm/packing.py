"""Packing tokenised documents into as few fixed-length training sequences as possible.

Bin completion over the histogram of piece lengths: the largest remaining length opens
a sequence, and a branch-and-bound search looks for the filling around it that wastes
least. A filling is used for as many sequences as the counts allow, so the work depends
on the number of different lengths and not on the number of documents. If that takes more
sequences than the tokens need, the most wasteful ones are opened again, and a search over
all undominated fillings tries to do with fewer. Documents then
take their places by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import neg

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.session import ensure_checkpoint_dir, stored

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECE = ("doc_id", "piece", "start", "length", "ids_crc32")
#: Nodes that the search for one filling visits at most; the best filling found so far is used then.
SEARCH_NODES = 2000
#: Sequences that are packed anew together, those with most waste first, and the partial fillings tried for them at most.
REOPENED, TRIED = 40, 200_000
#: Tokenised chunks that a Python worker remembers (some 150 bytes each).
CACHE_CHUNKS = 1_000_000


#: White space, as the tokeniser or Python sees it.
SPACE = r"[\x{1c}-\x{20}\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
IRREGULAR = f"^{SPACE}|{SPACE}{SPACE}|{SPACE}$"


class ChunkTokenizer:
    """Token ids of whole texts, put together from remembered ids of their words.

    For a byte-level BPE whose words start at white space: where single characters of
    white space separate all words, the ids of a text are those of its words in turn,
    each with the blank or line break before it. Other texts are tokenised whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.widths[number] = len(token)
        self.known: dict[str, bytes] = {}

    def _learn(self, chunks: list[str]) -> None:
        """Ids of chunks: alone for those that start a text, and else from one call on all of them joined."""
        first = [c for c in chunks if c[0] == "\r"]
        for chunk, found in zip(first, self.tokenizer.encode_batch_fast([c[1:] for c in first], add_special_tokens=False)):
            self.known[chunk] = np.array(found.ids, "<u4").tobytes()
        rest = [c for c in chunks if c[0] != "\r"]
        for at in range(0, len(rest), 20_000):
            part = rest[at:at + 20_000]
            spaced = [c if c[0] == "\n" else " " + c for c in part]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(spaced)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum([len(c.encode()) for c in spaced])) + 1
            raw, start = ids.tobytes(), 0
            for chunk, end in zip(part, (4 * ends).tolist()):
                self.known[chunk] = raw[start:end]
                start = end

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Parts of the texts: their positions, their ids one after another, and each text's number of ids.

        A null text counts as empty, and has no ids.
        """
        texts = pc.fill_null(texts, "")
        odd = pc.or_(pc.match_substring_regex(texts, IRREGULAR), pc.equal(texts, ""))
        for irregular in (False, True):
            places = np.flatnonzero(odd.to_numpy(zero_copy_only=False) == irregular)
            if not len(places):
                continue
            part = pc.binary_join_element_wise("\r", texts.take(pa.array(places)), "")
            if irregular:
                chunks, sizes = part, np.ones(len(places), np.int64)
            else:
                lists = pc.split_pattern(pc.replace_substring(part, "\n", " \n"), " ")
                chunks, sizes = lists.flatten(), np.diff(lists.offsets.to_numpy())
            coded = chunks.dictionary_encode()
            different = coded.dictionary.to_pylist()
            if len(self.known) > CACHE_CHUNKS:
                self.known = {}
            fresh = [c for c in different if c not in self.known]
            self._learn(fresh)
            found = list(map(self.known.__getitem__, different))
            if irregular:
                for chunk in fresh:
                    del self.known[chunk]
            ids = np.frombuffer(b"".join(found), "<u4")
            widths = np.array(list(map(len, found))) // 4
            codes = coded.indices.to_numpy()
            count = widths[codes]
            before = np.r_[0, np.cumsum(count)]
            flat = ids[np.repeat((np.cumsum(widths) - widths)[codes] - before[:-1], count) + np.arange(before[-1])]
            yield places, flat, np.diff(before[np.r_[0, np.cumsum(sizes)]])


_TOKENIZERS: dict[str, ChunkTokenizer] = {}


def _pieces(path: str, length: int):
    """The pieces of every document, numbered per length within the partition; only the first of several may be shorter."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _TOKENIZERS:
            _TOKENIZERS[path] = ChunkTokenizer(path)
        seen = Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                for places, ids, sizes in _TOKENIZERS[path].encode(part.column("text")):
                    rows, end = [], 0
                    for place, size in zip(places.tolist(), sizes.tolist()):
                        raw = ids[end:end + size].tobytes() + END_ID.to_bytes(4, "little")
                        end += size
                        cut = (size + 1) % length or min(size + 1, length)
                        bounds = [0, *range(cut, size + 2, length)]
                        rows += [(place, k, a, b - a, zlib.crc32(raw[4 * a:4 * b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                    place, piece, start, n, crc = (np.array(x, np.int64) for x in zip(*rows))
                    nth = []
                    for size in n.tolist():
                        nth.append(seen[size])
                        seen[size] += 1
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(place)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(n), pa.array(crc), pa.array(nth, pa.int64())],
                        ["doc_id", "piece", "start", "length", "ids_crc32", "nth"],
                    )

    return scan


def best_filling(room: int, lengths: list[int], counts: dict[int, int]) -> list[int]:
    """Lengths that leave least of ``room`` unused, as a branch-and-bound search finds them.

    ``lengths`` are the remaining ones, longest first. The first descent is best fit,
    always the longest that fits, and gives the first incumbent. A branch ends where
    even filling all its room couldn't beat the incumbent, and fillings that a single
    longer piece would dominate aren't extended, as the longer piece comes first.
    """
    best: list[int] = []
    waste, nodes = room, 0
    stack = [(room, 0, ())]
    while stack and waste and nodes < SEARCH_NODES:
        left, at, chosen = stack.pop()
        nodes += 1
        if left < waste:
            best, waste = list(chosen), left
        at = bisect_left(lengths, -left, lo=at, key=neg)
        while at < len(lengths) and chosen.count(lengths[at]) >= counts[lengths[at]]:
            at += 1
        if at == len(lengths) or left < lengths[-1]:
            continue
        stack.append((left, at + 1, chosen))
        stack.append((left - lengths[at], at, (*chosen, lengths[at])))
    return best


def _dominated(others: tuple[int, ...], left: int, free: list[int]) -> bool:
    """Whether a free piece could take the place of some of the pieces, or of none, and fill the room better.

    Exchanging the two never takes more sequences, so the better filling is enough to try.
    """
    sums = {(0, 0)}
    for n in others:
        sums |= {(total + n, min(size + 1, 2)) for total, size in sums}
    for total, size in sums:
        at = bisect_left(free, total + (size < 2))
        if at < len(free) and free[at] <= total + left:
            return True
    return False


def repacked(plan: list[tuple[int, ...]], length: int) -> list[tuple[int, ...]]:
    """The same pieces in fewer sequences, if a search of ``TRIED`` steps finds such a packing.

    Every undominated filling around the largest piece is tried, least waste first. The
    best packing so far bounds the waste that all sequences together may have to beat it.
    """
    pieces = Counter(n for filling in plan for n in filling)
    total = sum(n * k for n, k in pieces.items())
    best, steps, seen = plan, 0, {}

    def undominated(left: Counter, spare: int) -> list[tuple[int, tuple[int, ...]]]:
        nonlocal steps
        lengths = sorted(left)
        found, stack = [], [(length - lengths[-1], len(lengths), (lengths[-1],))]
        while stack and steps < TRIED:
            room, upto, chosen = stack.pop()
            steps += 1
            if room <= spare:
                free = [n for n in lengths if chosen.count(n) < left[n]]
                if not _dominated(chosen[1:], room, free):
                    found.append((room, chosen))
            for at in range(min(upto, bisect_left(lengths, room + 1))):
                if chosen.count(lengths[at]) < left[lengths[at]]:
                    stack.append((room - lengths[at], at + 1, (*chosen, lengths[at])))
        return sorted(found)

    def search(left: Counter, done: tuple[tuple[int, ...], ...], wasted: int) -> None:
        nonlocal best
        if not left:
            best = list(done)
            return
        state = tuple(sorted(left.items()))
        if seen.get(state, wasted + 1) <= wasted:
            return
        seen[state] = wasted
        for waste, filling in undominated(left, (len(best) - 1) * length - total - wasted):
            if wasted + waste > (len(best) - 1) * length - total:
                return
            search(left - Counter(filling), (*done, filling), wasted + waste)

    search(pieces, (), 0)
    return best


def fillings(counts: dict[int, int], length: int) -> list[tuple[list[int], int]]:
    """Which lengths share a sequence, and how many sequences are filled so, until no piece is left."""
    counts = dict(counts)
    lengths = sorted(counts, reverse=True)
    plan = []
    while lengths:
        largest = lengths[0]
        counts[largest] -= 1
        filling = [largest, *best_filling(length - largest, lengths, counts)]
        counts[largest] += 1
        used = Counter(filling)
        times = min(counts[n] // k for n, k in used.items())
        plan.append((filling, times))
        for n, k in used.items():
            counts[n] -= k * times
            if not counts[n]:
                lengths.remove(n)
    tokens = sum(sum(filling) * times for filling, times in plan)
    if sum(times for _, times in plan) * length - tokens < length:
        return plan
    kept, opened = [], []
    for filling, times in sorted(plan, key=lambda x: sum(x[0])):
        again = min(times, REOPENED - len(opened))
        opened += [tuple(filling)] * again
        if times > again:
            kept.append((filling, times - again))
    return kept + [(list(filling), times) for filling, times in Counter(repacked(opened, length)).items()]


def _places(plan: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """Per length, its runs of places: first rank, first sequence and offset of each run."""
    runs, taken, sequence = defaultdict(list), Counter(), 0
    for filling, times in plan:
        offset = 0
        for n in filling:
            runs[n].append((taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    return {n: np.array(found, np.int64) for n, found in runs.items()}


def _seated(places: dict[int, np.ndarray]):
    """Sequence and offset of each piece from its rank among the pieces of its length."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            seats = np.zeros((len(ranks), 2), np.int64)
            for n in np.unique(lengths).tolist():
                mine = np.flatnonzero(lengths == n)
                runs = places[n][np.searchsorted(places[n][:, 0], ranks[mine], side="right") - 1]
                seats[mine] = np.c_[runs[:, 1] + ranks[mine] - runs[:, 0], runs[:, 2]]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in PIECE], pa.array(seats[:, 0]), pa.array(seats[:, 1])], [*PIECE, "sequence_id", "offset"]
            )

    return scan


def packed_documents(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library,
    which every executor can read. A document is its text's ids and the end id 0; a
    null or empty text is the end id alone. Only longer documents are cut, the first
    piece being the shorter one. Returns ``doc_id``, ``piece``, ``start`` (ids before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``. Repeated rows are packed as often as they occur.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        .mapInArrow(_pieces(tokenizer, length), "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, nth bigint")
        .withColumn("part", F.spark_partition_id()),
        "pieces",
    )
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).checkpoint()
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("nth") + F.col("before"))
    return ranked.select(*PIECE, "rank").mapInArrow(
        _seated(_places(fillings(counts, length))),
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    )
