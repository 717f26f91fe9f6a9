"""Properties that hold for any input: checked on small random tables."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridelens.operators import crosstab as ct
from ridelens.operators import distribution as dist
from ridelens.operators import profile

LABELS = st.sampled_from(["a", "b", "B", " b", "c", None])
VALUES = st.one_of(st.none(), st.floats(min_value=-50, max_value=500, allow_nan=False).map(lambda v: round(v, 1)))
ROWS = st.lists(st.tuples(LABELS, LABELS, VALUES), min_size=0, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, data):
    return spark.createDataFrame(data, "r string, c string, v double")


@SETTINGS
@given(ROWS)
def test_shares_sum_to_100_and_totals_match(spark, data):
    df = _df(spark, data)
    dense = ct.crosstab(df, "r", "c").collect()
    sparse = ct.sparse_counts(df, "r", "c").collect()
    assert sum(x.rides for x in dense) == sum(x.rides for x in sparse)
    assert sorted((x.r, x.c, x.rides) for x in dense if x.rides) == sorted((x.r, x.c, x.rides) for x in sparse)
    shares = ct.share_within(ct.crosstab(df, "r", "c"), "r").collect()
    per_row = {}
    for x in shares:
        per_row[x.r] = per_row.get(x.r, 0.0) + x.pct
    assert all(abs(t - 100.0) < 1e-9 for t in per_row.values())


@SETTINGS
@given(ROWS)
def test_missing_plus_present_is_rows(spark, data):
    df = _df(spark, data)
    missing = {x.column_name: x.null_count for x in profile.null_counts(df).collect()}
    counts = {x.column_name: (x.non_null, x.distinct_values) for x in profile.distinct_counts(df).collect()}
    for col in ("r", "c", "v"):
        non_null, distinct = counts[col]
        assert missing[col] + non_null == len(data)
        assert distinct <= non_null


@SETTINGS
@given(ROWS)
def test_box_whiskers_enclose_the_box_and_quantiles_match_numpy(spark, data):
    df = _df(spark, data)
    groups = {}
    for r, _, v in data:
        if r is not None and v is not None:
            groups.setdefault(r, []).append(v)
    got = {x.r: x for x in dist.box_stats(df, "r", "v").collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        row = got[key]
        q1, med, q3 = np.percentile(values, [25, 50, 75])
        assert (round(row.q1, 9), round(row.median, 9), round(row.q3, 9)) == (round(q1, 9), round(med, 9), round(q3, 9))
        assert row.whisker_low <= row.q1 <= row.median <= row.q3 <= row.whisker_high
        iqr = q3 - q1
        outside = sum(1 for v in values if v < q1 - 1.5 * iqr or v > q3 + 1.5 * iqr)
        assert row.outliers == outside and row.n == len(values)
