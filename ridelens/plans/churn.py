"""Which customers won't book again soon, learned from what earlier customers did.

Everything known before a day gives a customer's features; whether they booked in the four
weeks from that day is the outcome. The model learns from one such day, is measured on a
later one, and then scores everybody as of the end of the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import stored

PERIOD_DAYS = 28
FEATURES = ["log_days_since_last", "log_active_days", "log_recent_days", "log_period_days", "log_usual_gap", "gaps_waited", "cancel_rate", "log_avg_value"]


def customer_days(rides: DataFrame) -> DataFrame:
    """One row per customer and day with a booking."""
    known = rides.where("customer_id is not null and ride_date is not null")
    return known.groupBy("customer_id", "ride_date").agg(
        F.count("*").alias("rides"), F.sum("cancelled_flag").alias("cancelled"), F.sum("booking_value").alias("value")
    )


def features_before(days: DataFrame, day: int) -> DataFrame:
    """What each customer's bookings before ``day`` (days since 1970) say, with ``churned``: none in the period from it."""
    at = F.unix_date("ride_date")
    past = at < day
    known = days.groupBy("customer_id").agg(
        F.max(F.when(past, at)).alias("last"), F.min(F.when(past, at)).alias("first"),
        F.count_if(past).alias("active_days"), F.count_if(past & (at >= day - 2 * PERIOD_DAYS)).alias("recent_days"),
        F.count_if(past & (at >= day - PERIOD_DAYS)).alias("period_days"),
        F.sum(F.when(past, F.col("rides"))).alias("rides"), F.sum(F.when(past, F.col("cancelled"))).alias("cancelled"),
        F.coalesce(F.sum(F.when(past, F.col("value"))), F.lit(0.0)).alias("value"),
        (F.count_if(~past & (at < day + PERIOD_DAYS)) == 0).cast("double").alias("churned"),
    ).where("active_days > 0")
    since = (F.lit(day) - F.col("last")).cast("double")
    gap = (F.lit(day) - F.col("first")) / F.col("active_days")
    return known.select(
        "customer_id", "churned", since.cast("int").alias("days_since_last"), F.log(since).alias("log_days_since_last"),
        *[F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in ("active_days", "recent_days", "period_days")],
        F.log1p(gap).alias("log_usual_gap"), F.least(since / gap, F.lit(20.0)).alias("gaps_waited"),
        (F.col("cancelled") / F.col("rides")).alias("cancel_rate"), F.log1p(F.greatest(F.col("value") / F.col("rides"), F.lit(0.0))).alias("log_avg_value"),
    )


def customer_churn_model(rides: DataFrame) -> tuple[DataFrame, float | None, float | None]:
    """Every customer's chance of not booking in the four weeks after the last ride date.

    Returns the scored customers (``customer_id``, ``days_since_last``, ``churn_probability``)
    and two areas under the ROC curve for the last four weeks of the data, which the
    model hasn't seen: the model's and that of ranking by days since the last booking.
    With less than two periods of data, or outcomes of one kind only, there is nothing to
    learn: everybody gets the share of churned customers and both areas are None.
    """
    days = stored(customer_days(rides), "customer-days")
    last = days.agg(F.max(F.unix_date("ride_date"))).first()[0]
    end = (last if last is not None else 0) + 1
    learned = stored(features_before(days, end - 2 * PERIOD_DAYS), "churn-features")
    now = features_before(days, end)
    kinds = {r.churned: r["count"] for r in learned.groupBy("churned").count().collect()}
    if len(kinds) < 2:
        share = next(iter(kinds), 0.5)
        return now.select("customer_id", "days_since_last", F.lit(float(share)).alias("churn_probability")), None, None
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="given"), StandardScaler(inputCol="given", outputCol="features", withMean=True),
        LogisticRegression(labelCol="churned", regParam=0.001, maxIter=50),
    ]).fit(learned)
    later = model.transform(features_before(days, end - PERIOD_DAYS)).select("churned", "rawPrediction", "log_days_since_last")
    area = BinaryClassificationEvaluator(labelCol="churned")
    scored = model.transform(now).select("customer_id", "days_since_last", vector_to_array("probability")[1].alias("churn_probability"))
    return scored, area.evaluate(later), area.setRawPredictionCol("log_days_since_last").evaluate(later)
