"""Streaming jobs and the incremental loader survive stops and restarts without loss or repeats."""

import datetime as dt
import os
import uuid


from helpers import rows
from ridelens.plans import hourly
from ridelens.plans.rides import prepare
from ridelens.sources import incremental
from ridelens.streaming import bookings as streams

T = dt.datetime
SCHEMA = "booking_id string, date_text string, time_text string, booking_status string, loaded_at timestamp_ntz"

# Made-up bookings in landing order, with a repeated id landing later and a late row.
BATCH_1 = [
    ("b1", "2024-01-01", "08:00:00", "Completed", T(2024, 1, 1, 8, 30)),
    ("b2", "2024-01-01", "08:10:00", "Cancelled by Rider", T(2024, 1, 1, 8, 40)),
    ("b1", "2024-01-01", "08:00:00", "Cancelled by Driver", T(2024, 1, 1, 9, 0)),
]
BATCH_2 = [
    ("b3", "2024-01-01", "9:5:0", None, T(2024, 1, 2, 10, 0)),
    ("b2", "2024-01-01", "08:10:00", "Completed", T(2024, 1, 5, 0, 0)),
    ("b4", "2023-12-28", "23:00:00", "Completed", T(2024, 1, 6, 0, 0)),
]


def _dirs(spark):
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), "stream-tests", uuid.uuid4().hex)
    return f"{base}/landing", f"{base}/table", f"{base}/checkpoint"


def _land(spark, landing, data):
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _stream(spark, landing):
    return streams.booking_stream(spark, landing, spark.createDataFrame([], SCHEMA).schema)


def test_hourly_counts_across_restart(spark):
    landing, table, checkpoint = _dirs(spark)
    _land(spark, landing, BATCH_1)
    streams.run_hourly_counts(_stream(spark, landing), table, checkpoint)
    _land(spark, landing, BATCH_2)
    streams.run_hourly_counts(_stream(spark, landing), table, checkpoint)
    streams.run_hourly_counts(_stream(spark, landing), table, checkpoint)
    batch = prepare(spark.createDataFrame(BATCH_1 + BATCH_2, SCHEMA))
    assert rows(streams.stream_rides_per_hour(spark, table)) == rows(hourly.rides_per_hour(batch))
    assert rows(streams.stream_cancel_rate_by_hour(spark, table)) == rows(hourly.cancel_rate_by_hour(batch))


def test_first_arrivals_across_restart(spark):
    landing, table, checkpoint = _dirs(spark)
    _land(spark, landing, BATCH_1)
    streams.run_first_arrivals(_stream(spark, landing), table, checkpoint)
    _land(spark, landing, BATCH_2)
    streams.run_first_arrivals(_stream(spark, landing), table, checkpoint)
    _land(spark, landing, BATCH_1)
    streams.run_first_arrivals(_stream(spark, landing), table, checkpoint)
    got = rows(spark.read.parquet(table).select("booking_id", "booking_status"))
    assert got == [("b1", "Completed"), ("b2", "Cancelled by Rider"), ("b3", None), ("b4", "Completed")]


def test_late_cutoff_counts(spark):
    landing, table, checkpoint = _dirs(spark)
    _land(spark, landing, BATCH_1)
    streams.run_daily_on_time_counts(_stream(spark, landing), table, checkpoint)
    _land(spark, landing, BATCH_2)
    streams.run_daily_on_time_counts(_stream(spark, landing), table, checkpoint)
    got = rows(streams.stream_daily_rides_late_cutoff(spark, table))
    assert got == [(dt.date(2023, 12, 28), 0, 1), (dt.date(2024, 1, 1), 4, 1)]
    # The last row landed on 2024-01-06: both dates closed two days after their end, in the second run.
    closed = [(dt.date(2023, 12, 28), 0, 1), (dt.date(2024, 1, 1), 4, 1)]
    assert rows(streams.closed_daily_rides(spark, table)) == closed
    _land(spark, landing, [("b5", "2024-01-01", "08:00:00", "Completed", T(2024, 1, 7)), ("b6", "2024-01-07", "08:00:00", "Completed", T(2024, 1, 7, 9))])
    streams.run_daily_on_time_counts(_stream(spark, landing), table, checkpoint)
    assert rows(streams.closed_daily_rides(spark, table)) == closed
    assert (dt.date(2024, 1, 1), 4, 2) in rows(streams.stream_daily_rides_late_cutoff(spark, table))


# Made-up export files: a header with a byte-order mark, a quoted comma, a blank line,
# a short line, an unbalanced quote and a repeated line.
FILES = {
    "landing/ride_exports/2024-01-01/a.csv": [
        "﻿Date,Time,Booking ID,Booking Status,Customer ID,Vehicle Type,Pickup Location,Drop Location,Avg CTAT,Incomplete Rides,Incomplete Rides Reason,Booking Value,Ride Distance,Customer Rating,Driver Rating,Payment Method\r",
        '2024-01-01,08:00:00,BK1,Completed,C1,Sedan,"Hill, North",Port,12.5,NA,,100,3.5,4.5,4.0,Card\r',
        "",
        "2024-01-01,08:00:00,BK2,Completed,C1,Sedan,Port",
        '2024-01-01,08:00:00,BK3,Completed,C1,Sedan,"Port,Dock,12,,,,,,,,',
    ],
    "landing/ride_exports/2024-01-02/b.csv": [
        "Date,Time,Booking ID,Booking Status,Customer ID,Vehicle Type,Pickup Location,Drop Location,Avg CTAT,Incomplete Rides,Incomplete Rides Reason,Booking Value,Ride Distance,Customer Rating,Driver Rating,Payment Method",
        '2024-01-02,9:5:3,BK4,Incomplete,C2,Auto,"Say ""Hi"" Gate",Port,n/a,1,Rider Request,80,12 km,#N/A,NULL,Cash',
        '2024-01-02,9:5:3,BK4,Incomplete,C2,Auto,"Say ""Hi"" Gate",Port,n/a,1,Rider Request,80,12 km,#N/A,NULL,Cash',
    ],
}


def _lines(spark, names):
    data = [(n, i + 1, line) for n in names for i, line in enumerate(FILES[n])]
    return spark.createDataFrame(data, "file_name string, line_no int, line string")
