"""Compare Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["ride_bookings", "booking_changes", "booking_csv_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _same_but_for_rounding(got: list[tuple], want: list[tuple]) -> bool:
    """Whether rows agree to nine digits; sums in another order can fall on either side of a rounding step."""

    def order(row: tuple) -> str:
        return repr([round(v, 3) if isinstance(v, float) else _norm(v) for v in row])

    def same(a, b) -> bool:
        return math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else _norm(a) == _norm(b)

    pairs = zip(sorted(got, key=order), sorted(want, key=order))
    return len(got) == len(want) and all(same(a, b) for g, w in pairs for a, b in zip(g, w))


def compare(spark_df, data_dir: str, sql: str) -> None:
    """Assert the Spark result equals the SQL result as a multiset of rows (floats to 6 places)."""
    names, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [n.lower() for n in names], (spark_df.columns, names)
    rows = [tuple(r) for r in spark_df.collect()]
    got, want = normalized(rows), normalized(expected)
    missing = want - got
    extra = got - want
    left = [[r for r in side if tuple(map(_norm, r)) in odd] for side, odd in ((rows, extra), (expected, missing))]
    assert (not missing and not extra) or _same_but_for_rounding(*left), (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )
