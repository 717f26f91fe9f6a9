"""Patterns of places and rebookings of failed bookings, against brute force and reference SQL."""

import datetime as dt
import itertools
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import rows
from oracle import compare
from ridelens.operators import sequences
from ridelens.operators.sequences import frequent_sequences
from ridelens.plans import customers
from ridelens.plans.rides import prepare
from ridelens.sources.tables import ride_bookings
from ridelens.streaming import rebookings
from ridelens.streaming.bookings import booking_stream


def follows(events, pattern):
    """Whether the items occur in order at strictly later times, trying the earliest place for each."""
    at = -1
    for item in pattern:
        later = [t for t, x in events if x == item and t > at]
        if not later:
            return False
        at = min(later)
    return True


def test_frequent_sequences_match_brute_force(spark):
    rng = random.Random(3)
    events = [(f"c{k}", rng.choice("aabcd"), rng.randint(0, 6)) for k in range(12) for _ in range(rng.randint(1, 6))]
    events += [("long", rng.choice("aabbc"), t) for t in range(300)] + [("long", "d", 299), (None, "a", 1), ("c1", None, 1), ("c1", "a", None)]
    got = frequent_sequences(spark.createDataFrame(events + events[:20], "who string, what string, at int"), "who", "what", "at", least=3)
    people = {}
    for who, what, at in events:
        if None not in (who, what, at):
            people.setdefault(who, []).append((at, what))
    want = {}
    for n in range(2, 7):
        for pattern in itertools.product("abcd", repeat=n):
            k = sum(follows(e, pattern) for e in people.values())
            if k >= 3:
                want[pattern] = (k, 100.0 * k / len(people))
    assert max(map(len, want)) in (3, 4, 5)
    assert {tuple(r["items"]): (r["actors"], r["share_pct"]) for r in got.collect()} == want


def test_actors_are_followed_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sequences, "PART_EVENTS", 100)
    kept, store = {}, sequences.stored
    monkeypatch.setattr(sequences, "stored", lambda df, purpose: kept.setdefault((purpose, len(kept)), store(df, purpose)))
    events = [(f"c{k}", what, at) for k in range(1000) for at, what in enumerate("ab")] + [("busy", "ab"[t % 2], t) for t in range(1000)]
    got = frequent_sequences(spark.createDataFrame(events, "who string, what string, at int"), "who", "what", "at")
    assert [(r["items"], r["actors"]) for r in got.collect()] == [(["a", "b"], 1001)]
    ends = [df for (purpose, _), df in kept.items() if purpose == "sequence-ends"]
    sizes = [df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] for df in ends[:2]]
    assert max(sizes) < 200


def test_no_events_have_no_sequences(spark):
    assert frequent_sequences(spark.createDataFrame([], "who string, what string, at int"), "who", "what", "at").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebooking_outcomes_match_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    compare(customers.rebooking_outcomes(prepare(ride_bookings(spark, path))), path, customers.REBOOKING_OUTCOMES_SQL)


def test_few_moments_are_given_to_two_spans(spark):
    moments = spark.range(-3000, 3000).select("id", customers.spans_seeing("id", 10).alias("spans")).collect()
    spans = {m["id"]: m["spans"] for m in moments}
    assert all(spans[at][0] in spans[at + k] for at in range(-3000, 2990) for k in range(11) if at + k < 3000)
    assert sum(map(len, spans.values())) < 1.1 * len(spans)


SCHEMA = "booking_id string, customer_id string, date_text string, time_text string, booking_status string, loaded_at timestamp_ntz"


def crowded_bookings(n):
    """Made-up bookings of few customers around midnight, with ids that recur at other times and rows that land late."""
    rng = random.Random(5)
    found = []
    for _ in range(n):
        at = dt.datetime(2024, 1, 1, 22) + dt.timedelta(seconds=rng.randrange(0, 15_000, 100))
        landed = at + dt.timedelta(hours=rng.choice([0, 1, 90]))
        status = rng.choice(["Completed", "Incomplete", None])
        found.append((f"b{rng.randint(1, 4)}", rng.choice(["c1", "c1", "c2", None]), f"{at:%Y-%m-%d}", f"{at:%H:%M:%S}", status, landed))
    return sorted(found + found[:5], key=lambda r: r[-1])


def brute_force(bookings):
    rows = [(b, c, dt.datetime.fromisoformat(f"{d} {t}"), s, landed) for b, c, d, t, s, landed in bookings if c]
    for b, c, at, status, landed in rows:
        if status != "Completed":
            later = [(t, s) for i, who, t, s, _ in rows if who == c and i != b and dt.timedelta(0) < t - at <= dt.timedelta(hours=1)]
            done = [t for t, s in later if s == "Completed"]
            yield b, c, landed, at, min((t for t, _ in later), default=None), min(done, default=None)


def test_streamed_rebookings_are_corrected_across_restarts(spark):
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), "rebooking-tests", uuid.uuid4().hex)
    bookings = crowded_bookings(150)
    schema = spark.createDataFrame([], SCHEMA).schema
    for start, end in ((0, 40), (40, 110), (110, len(bookings))):
        spark.createDataFrame(bookings[start:end], SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        rebookings.run_rebookings(booking_stream(spark, f"{base}/landing", schema), f"{base}/table", f"{base}/checkpoint")
        key = lambda r: tuple((v is None, v) for v in r)
        assert rows(rebookings.current_rebookings(spark, f"{base}/table")) == sorted(brute_force(bookings[:end]), key=key)
