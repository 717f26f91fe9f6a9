"""Near-equal labels, important places, churn and percentiles of any period, against brute force and planted signals."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from ridelens.operators.flow import importance
from ridelens.plans import approximate, churn, locations
from ridelens.plans.rides import prepare
from ridelens.sources.tables import ride_bookings


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def solved(edges):
    names = sorted({x for a, b, _ in edges for x in (a, b)})
    at, n = {x: k for k, x in enumerate(names)}, len(names)
    move = np.zeros((n, n))
    for a, b, w in edges:
        move[at[b], at[a]] += w
    total = move.sum(axis=0)
    move = np.where(total > 0, move / np.maximum(total, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))))


def test_importance_matches_dense_solution(spark):
    rng = random.Random(1)
    pairs = {(rng.choice("abcdefgh"), rng.choice("abcdefghijk")): rng.randint(1, 50) for _ in range(30)} | {("p", "q"): 3, ("q", "p"): 1}
    edges = [(a, b, w) for (a, b), w in pairs.items()]
    got = dict(map(tuple, importance(spark.createDataFrame(edges, "start string, end string, weight bigint")).collect()))
    assert got == pytest.approx(solved(edges), abs=1e-7)
    assert importance(spark.createDataFrame([], "start string, end string, weight bigint")).isEmpty()


def test_place_importance_counts_every_move(spark, sf001):
    rides = prepare(ride_bookings(spark, sf001))
    moves = rides.where("booking_status = 'Completed'").dropna(subset=["pickup_location", "drop_location"])
    routes = moves.groupBy("pickup_location", "drop_location").count().collect()
    places = locations.place_importance(rides).collect()
    assert {r.place: r.importance for r in places} == pytest.approx(solved([tuple(r) for r in routes]), abs=1e-6)
    assert sum(r.rides_out for r in places) == sum(r.rides_in for r in places) == moves.count()


def test_churn_model_beats_recency_on_a_later_period(spark):
    # Made-up customers: some book every other day until they stop for good, others every three weeks without end.
    rng, rows = random.Random(3), []
    for c in range(1500):
        gap, day = rng.choice([2, 20]), rng.randrange(30)
        stops = rng.randrange(60, 300) if gap == 2 else 400
        while day < min(stops, 200):
            rows.append((f"C{c}", dt.date(2024, 1, 1) + dt.timedelta(days=day), 0, 10.0))
            day += max(1, round(rng.gauss(gap, gap / 6)))
    rides = spark.createDataFrame([*rows, (None, dt.date(2024, 1, 1), 0, 1.0), ("C0", None, 1, None)], "customer_id string, ride_date date, cancelled_flag int, booking_value double")
    scored, area, recency = churn.customer_churn_model(rides)
    assert area > recency + 0.02 and area > 0.8
    assert scored.count() == len({r[0] for r in rows}) and scored.where("churn_probability between 0 and 1").count() == scored.count()
    few, none, _ = churn.customer_churn_model(rides.where("ride_date < '2024-01-10'"))
    assert none is None and few.count() > 0
    assert churn.customer_churn_model(rides.limit(0))[0].isEmpty()


def test_percentiles_of_any_period_keep_their_rank(spark, data_root):
    rides = prepare(ride_bookings(spark, os.path.join(data_root, "sf0.01")))
    summaries = approximate.daily_value_summaries(rides).cache()
    data = rides.select("vehicle_type", "ride_date", "booking_value").dropna().toPandas()
    months = approximate.value_quantiles_by_months(summaries).collect()
    periods = [(r, r.first_month, (r.last_month + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)) for r in months]
    days = approximate.value_quantiles_between(summaries, "2024-02-27", "2024-03-04").collect()
    periods += [(r, dt.date(2024, 2, 27), dt.date(2024, 3, 4)) for r in days]
    assert len(months) == data.vehicle_type.nunique() * 12 * 13 // 2 and len(days) == data.vehicle_type.nunique()
    for r, first, last in periods:
        values = data[(data.vehicle_type == r.vehicle_type) & (data.ride_date >= first) & (data.ride_date <= last)].booking_value.to_numpy()
        assert r.n == len(values)
        for name, share in approximate.SHARES.items():
            assert (values == r[name]).any()
            assert (values < r[name]).sum() <= (share + 0.01) * r.n and (values <= r[name]).sum() >= (share - 0.01) * r.n
