"""Packing takes as few sequences as an exhaustive search."""

import random
from collections import Counter
from functools import cache

from ridelens.llm import packing


def taken(pieces, length):
    plan = packing.fillings(Counter(pieces), length)
    assert Counter({n: k for n, k in Counter(pieces).items()}) == sum((Counter(list(f) * k) for f, k in plan), Counter())
    assert all(sum(f) <= length for f, _ in plan)
    return sum(k for _, k in plan)


def fewest(pieces, length):
    """Put each piece into every sequence with room, and into a new one."""

    @cache
    def rest(at, rooms):
        if at == len(pieces):
            return len(rooms)
        n = pieces[at]
        options = {tuple(sorted((*rooms[:k], r - n, *rooms[k + 1:]))) for k, r in enumerate(rooms) if r >= n}
        return min(rest(at + 1, o) for o in options | {tuple(sorted((*rooms, length - n)))})

    return rest(0, ())


def test_pieces_that_best_fit_alone_spreads_over_four_sequences():
    assert taken([1408, 1152, 1152, 768, 512, 384, 384, 256, 128], 2048) == 3


def test_small_cases_take_the_fewest_sequences():
    rng = random.Random(6)
    for _ in range(150):
        length = rng.choice([20, 37, 60])
        pieces = sorted((rng.randint(2, length) if rng.random() < 0.3 else rng.randint(2, length // 2) for _ in range(rng.randint(1, 9))), reverse=True)
        assert taken(pieces, length) == fewest(tuple(pieces), length), (pieces, length)


def test_many_pieces_are_packed_in_bounded_time():
    rng = random.Random(7)
    pieces = [rng.choice([rng.randint(1, 2048), rng.randint(900, 1100)]) for _ in range(20_000)]
    assert taken(pieces, 2048) >= sum(pieces) / 2048
    # Two sequences hold 700 + 650 + 650, and the other 998 pieces go in pairs.
    assert taken([700] * 999 + [650] * 5, 2048) == 501
