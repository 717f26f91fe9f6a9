"""Every input line and value is accounted for: odd CSV lines, constant groups, nested columns, ties."""

import os

import pytest

from ridelens.functions import parse_date, parse_time_parts
from ridelens.operators.distribution import group_density
from ridelens.operators.profile import repeated_profile
from ridelens.plans.customers import customer_value_rank
from ridelens.sources.csv_files import overlong_csv_rows, read_csv_files


def test_lines_with_surplus_fields_are_set_apart_even_if_empty(spark, tmp_path):
    # Made-up lines: the third, fourth and last have more than two fields.
    lines = ["a,b", "1,2", "7,8,,9", "7,8,", "3", '"4,5",6', '"x ""y"", z",,,', ",", ""]
    (tmp_path / "some.csv").write_text("\n".join(lines))
    kept = read_csv_files(spark, str(tmp_path), ["a", "b"])
    assert [tuple(r) for r in kept.collect()] == [("1", "2"), ("3", None), ("4,5", "6"), (None, None)]
    assert kept.count() == 4 and [r.b for r in kept.select("b").collect()] == ["2", None, "6", None]
    apart = overlong_csv_rows(spark, str(tmp_path), ["a", "b"])
    assert apart.count() == 3 and [r._line for r in apart.collect()] == ["7,8,,9", "7,8,", '"x ""y"", z",,,']


def test_short_lines_are_padded_and_long_ones_set_apart(spark, tmp_path):
    path = os.path.join(tmp_path, "odd.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("a,b,c\n1,2,3\n4,5\n6,7,8,9\n10,11,12,\n")
    kept = read_csv_files(spark, path, ["a", "b", "c"])
    assert kept.count() == 2
    assert sorted(map(tuple, kept.collect())) == [("1", "2", "3"), ("4", "5", None)]
    assert [r.a for r in overlong_csv_rows(spark, path, ["a", "b", "c"]).collect()] == ["6", "10"]


@pytest.mark.parametrize("value", [0.1, 3.0, 1e-9])
def test_equal_values_have_no_density_curve(spark, value):
    df = spark.createDataFrame([("x", value)] * 3, "k string, v double")
    (row,) = group_density(df, "k", "v").collect()
    assert (row.grid_index, row.v, row.density) == (0, value, None)


def test_times_and_dates_end_with_their_text(spark):
    df = spark.createDataFrame([("08:00:00\n", "2024-01-01\n"), ("08:00:00", "2024-01-01")], "t string, d string")
    got = df.select(parse_time_parts("t")[0].alias("h"), parse_date("d").alias("d")).collect()
    assert (got[0].h, got[0].d) == (None, None)
    assert got[1].h == 8 and str(got[1].d) == "2024-01-01"


def test_nested_values_are_told_apart(spark):
    df = spark.createDataFrame([(["a, b"],), (["a", "b"],)], "v array<string>")
    (row,) = repeated_profile(df).collect()
    assert row.distinct_values == 2


def test_customers_tied_at_the_last_rank_are_all_kept(spark):
    # Made-up bookings: three customers whose totals are equal but are summed from different parts.
    parts = {"a": [0.1, 0.2, 0.3], "b": [0.3, 0.2, 0.1], "c": [0.6], "d": [5.0], "e": [0.5]}
    data = [(c, "Completed", v) for c, values in parts.items() for v in values]
    df = spark.createDataFrame(data, "customer_id string, booking_status string, booking_value double").repartition(5)
    got = [(r.customer_id, r.value_rank) for r in customer_value_rank(df, 2).collect()]
    assert got == [("d", 1), ("a", 2), ("b", 2), ("c", 2)]
