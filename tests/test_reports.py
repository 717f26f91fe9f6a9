"""Report writers: one run writes every report, and each equals its standalone query."""

import os
import uuid

from helpers import rows
from ridelens.operators import profile
from ridelens.plans import report
from ridelens.plans.rides import prepare
from ridelens.sources.tables import ride_bookings


def _out(spark, name):
    return os.path.join(spark.conf.get("spark.checkpoint.dir"), "report-tests", name, uuid.uuid4().hex)


def test_data_quality_report_matches_the_profiles(spark, odd_dir):
    raw = ride_bookings(spark, odd_dir)
    paths = report.write_data_quality_report(raw, _out(spark, "quality"))
    assert rows(spark.read.parquet(paths["missing_profile"])) == rows(profile.missing_profile(raw))
    assert rows(spark.read.parquet(paths["repeated_profile"])) == rows(profile.repeated_profile(raw))
    assert rows(spark.read.parquet(paths["duplicate_summary"])) == rows(profile.duplicate_summary(raw))
    combined = report.read_data_quality_report(spark, paths)
    assert combined.count() == len(raw.columns)


def test_ride_report_writes_every_analysis(spark, sf001):
    raw = ride_bookings(spark, sf001)
    index = {r.analysis: r for r in report.write_ride_report(raw, _out(spark, "rides")).collect()}
    assert len(index) == len(report.RIDE_ANALYSES) + 3
    rides = prepare(raw)
    for name in ("cancel_rate_by_hour", "value_box_by_vehicle", "top_pickups_by_hour"):
        written = spark.read.parquet(index[name].path)
        assert rows(written) == rows(report.RIDE_ANALYSES[name](rides))
