"""Models learn planted signals and beat simple baselines on held-out rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ridelens.plans import models
from ridelens.plans.rides import prepare


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up bookings: night and Luxury bookings are rarely completed, and value
    # grows with distance at a rate set by the vehicle type.
    rng = random.Random(11)
    vehicles = {"Sedan": 10.0, "Luxury": 25.0, "Bike": 4.0}
    data = []
    for i in range(6000):
        v = rng.choice(list(vehicles))
        hour = rng.randrange(24)
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(120))
        risky = hour < 5 or v == "Luxury"
        status = "Cancelled by Rider" if rng.random() < (0.8 if risky else 0.1) else "Completed"
        dist = round(rng.uniform(1, 30), 2)
        value = round(vehicles[v] * dist + rng.gauss(0, 5), 1)
        data.append(
            (f"B{i}", day.isoformat(), f"{hour}:{rng.randrange(60)}:00", status, f"C{rng.randrange(300)}", v,
             f"P{rng.randrange(20)}", f"D{rng.randrange(20)}", value, str(dist), dt.datetime(2024, 6, 1))
        )
    schema = (
        "booking_id string, date_text string, time_text string, booking_status string, customer_id string, "
        "vehicle_type string, pickup_location string, drop_location string, booking_value double, "
        "ride_distance_text string, loaded_at timestamp_ntz"
    )
    return prepare(spark.createDataFrame(data, schema)).cache()


def test_cancellation_model_separates_held_out_rows(planted):
    scored, auc = models.cancellation_risk_model(planted)
    # With 47% risky rows cancelled at 0.8 and the rest at 0.1, a perfect
    # risk score reaches an AUC of about 0.855; random scoring gives 0.5.
    assert auc > 0.8
    assert scored.count() == planted.count()
    assert scored.where(F.col("cancel_probability").isNull()).count() == 0


def test_value_model_beats_the_mean(planted):
    scored, rmse, baseline = models.booking_value_model(planted)
    assert rmse < 0.3 * baseline
    assert scored.count() == planted.count()


def test_segments_cover_every_customer(planted):
    seg = models.customer_segments(planted, k=3)
    assert seg.count() == planted.select("customer_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {0, 1, 2}


def test_forecast_follows_weekly_pattern(spark):
    # Made-up daily demand: weekends have twice the weekday bookings.
    start = dt.date(2024, 1, 1)
    data = []
    for d in range(84):
        day = start + dt.timedelta(days=d)
        n = 20 if day.weekday() >= 5 else 10
        data += [(day, "Sedan")] * n
    daily = spark.createDataFrame(data, "ride_date date, vehicle_type string")
    forecast = models.daily_demand_forecast(daily, horizon=14).collect()
    assert len(forecast) == 14
    for r in forecast:
        expected = 20.0 if r.ride_date.weekday() >= 5 else 10.0
        assert r.forecast_rides == pytest.approx(expected)


def test_segments_read_stored_profiles(planted):
    plan = models.customer_segments(planted, k=2)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Window" not in plan


def test_risk_scores_read_stored_features(planted):
    scored, _ = models.cancellation_risk_model(planted)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan
