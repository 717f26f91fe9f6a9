"""Copies of whole rows, and tables written as snapshots."""

import os

from ridelens.operators.profile import row_copies


def test_rows_that_only_share_a_hash_are_no_copies(spark):
    # Hashing skips NULLs, so the first two rows have one hash.
    data = [(None, "a", 1.0), ("a", None, 1.0), ("b", "c", float("nan")), ("b", "c", float("nan")), ("d", "e", -0.0), ("d", "e", 0.0), ("f", "g", 2.0)]
    got = row_copies(spark.createDataFrame(data, "x string, y string, z double"))
    assert sorted((r.x or "", r.y or "", r["_copies"]) for r in got.collect()) == [("", "a", 1), ("a", "", 1), ("b", "c", 2), ("d", "e", 2), ("f", "g", 1)]
