"""Current bookings: latest versions, change merging, idempotence and the feed audit."""

import datetime as dt

from pyspark.sql import functions as F
from ridelens import jobs
from ridelens.sources.tables import ride_bookings

T = dt.datetime


def _bookings(spark):
    # Made-up bookings: b1 lands twice with a status change, b2 once, b3 once.
    data = [
        ("b1", "Incomplete", 10.0, "Cash", 4.0, T(2024, 1, 1, 8)),
        ("b1", "Completed", 12.0, "Cash", 4.0, T(2024, 1, 1, 9)),
        ("b2", "Completed", 20.0, "Card", 3.0, T(2024, 1, 2, 8)),
        ("b3", "Completed", 30.0, "Card", 5.0, T(2024, 1, 3, 8)),
    ]
    return spark.createDataFrame(
        data, "booking_id string, booking_status string, booking_value double, payment_method string, driver_rating double, loaded_at timestamp_ntz"
    )


def _changes(spark):
    # Made-up change feed: a re-delivered update, a delete then an update, and an unknown booking.
    data = [
        (1, "b1", " UPDATE", T(2024, 2, 1), None, 15.0, None, None),
        (1, "b1", " UPDATE", T(2024, 2, 1), None, 15.0, None, None),
        (2, "b1", "update", T(2024, 2, 2), "Cancelled by Rider", None, None, None),
        (3, "b2", "delete", T(2024, 2, 1), None, None, None, None),
        (4, "b3", "update", T(2024, 2, 1), None, None, "Wallet", None),
        (5, "b3", "delete", T(2024, 2, 2), None, None, None, None),
        (6, "b3", "update", T(2024, 2, 3), None, 33.0, None, None),
        (7, "zz", "update", T(2024, 2, 3), "Completed", None, None, None),
        (8, "b2", None, T(2024, 2, 4), "Completed", None, None, None),
    ]
    return spark.createDataFrame(
        data,
        "change_id bigint, booking_id string, op string, changed_at timestamp_ntz, booking_status string, booking_value double, payment_method string, driver_rating double",
    )


def test_dedupe_on_tied_landing_times(spark, odd_dir):
    raw = ride_bookings(spark, odd_dir)
    got = jobs.dedupe_bookings(spark, odd_dir)
    assert got.count() == raw.select("booking_id").distinct().count()
    latest = raw.groupBy("booking_id").agg(F.max("loaded_at").alias("latest"))
    assert got.join(latest, "booking_id").where(F.col("loaded_at") != F.col("latest")).count() == 0
    assert got.subtract(raw).count() == 0
