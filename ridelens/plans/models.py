"""Models trained on the booking table with Spark ML: segments, cancellation risk, value and demand.

Features are built with DataFrame aggregates and joins, so they scale with
the table; training uses Spark ML estimators, which aggregate over all
partitions per iteration. Rows are split into training and held-out sets by
a hash of ``booking_id`` (or ``customer_id``), so a split is reproducible
and does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import Interaction, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions import day_name
from ridelens.operators.grouping import not_null
from ridelens.session import ensure_checkpoint_dir, stored

# Share of rows held out for evaluation, in tenths.
HELD_OUT_TENTHS = 2


def held_out(key: str) -> Column:
    """True for the rows whose key hashes into the held-out share."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(10)) < HELD_OUT_TENTHS


def _label(c: str) -> Column:
    """A categorical feature as text, with missing values as their own category."""
    return F.coalesce(F.col(c).cast("string"), F.lit("(missing)"))


def _categorical_stages(columns: list[str]) -> tuple[list, list[str]]:
    indexer = StringIndexer(inputCols=[f"{c}_label" for c in columns], outputCols=[f"{c}_idx" for c in columns], handleInvalid="keep")
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in columns], outputCols=[f"{c}_vec" for c in columns], handleInvalid="keep"
    )
    return [indexer, encoder], [f"{c}_vec" for c in columns]


# Customer segments


SEGMENT_FEATURES = ["log_rides", "cancel_rate", "avg_value", "avg_distance", "vehicle_types", "active_days", "peak_share"]


def customer_profiles(rides: DataFrame) -> DataFrame:
    """One behaviour profile per customer, from partial aggregates over all bookings."""
    peak = F.col("hour").isin(8, 9, 17, 18, 19)
    return (
        rides.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.avg(F.col("cancelled_flag").cast("double")).alias("cancel_rate"),
            F.avg("booking_value").alias("avg_value"),
            F.avg("ride_distance").alias("avg_distance"),
            F.count_distinct("vehicle_type").alias("vehicle_types"),
            F.count_distinct("ride_date").alias("active_days"),
            F.avg(F.when(F.col("hour").isNotNull(), peak.cast("double"))).alias("peak_share"),
        )
        .withColumn("log_rides", F.log1p(F.col("rides").cast("double")))
        .fillna(0.0, subset=["avg_value", "avg_distance", "peak_share"])
    )


def customer_segments(rides: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group customers into ``k`` behaviour segments by k-means on standardised profiles.

    Returns one row per customer with its ``segment`` and the profile it was
    assigned from.
    """
    profiles = stored(customer_profiles(rides), "customer-profiles")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=30, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select(
        "customer_id",
        F.col("segment").cast("int"),
        "rides",
        (F.col("cancel_rate") * F.lit(100.0)).alias("cancel_rate_pct"),
        "avg_value",
        "avg_distance",
        "vehicle_types",
        "active_days",
        "peak_share",
    )


# Cancellation risk


def customer_history(rides: DataFrame) -> DataFrame:
    """Per customer and booking date: bookings and non-completed bookings on earlier dates.

    Bookings collapse to one row per customer and date before the running
    window, so a customer's window spans its active days, not its bookings.
    """
    daily = (
        rides.where(not_null("customer_id", "ride_date"))
        .groupBy("customer_id", "ride_date")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("cancelled_flag").alias("_c"))
    )
    before = Window.partitionBy("customer_id").orderBy("ride_date").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        "customer_id",
        "ride_date",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("double").alias("prior_rides"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).cast("double").alias("prior_not_completed"),
    )


RISK_CATEGORIES = ["hour", "day_order", "vehicle_type", "pickup_location", "drop_location"]


def cancellation_features(rides: DataFrame) -> DataFrame:
    """Each booking's label and features, with the columns that name it."""
    rides = rides.select("booking_id", "loaded_at", "customer_id", "ride_date", "cancelled_flag", *RISK_CATEGORIES)
    history = customer_history(rides)
    feats = rides.join(history, on=["customer_id", "ride_date"], how="left").fillna(
        0.0, subset=["prior_rides", "prior_not_completed"]
    )
    return feats.withColumns(
        {
            "log_prior_rides": F.log1p("prior_rides"),
            "prior_cancel_rate": F.when(
                F.col("prior_rides") > 0, F.col("prior_not_completed") / F.col("prior_rides")
            ).otherwise(F.lit(0.0)),
            "has_history": (F.col("prior_rides") > 0).cast("double"),
            "label": F.col("cancelled_flag").cast("double"),
            "held_out": held_out("booking_id"),
            **{f"{c}_label": _label(c) for c in RISK_CATEGORIES},
        }
    )


def cancellation_risk_model(rides: DataFrame) -> tuple[DataFrame, float]:
    """Train a logistic model of "not completed" and score every booking.

    Features: hour, weekday, vehicle type, pickup and drop place, and the
    customer's bookings and non-completion share on earlier dates. Returns the
    scored bookings and the area under the ROC curve on held-out bookings. The
    features are stored once, as training, scoring and evaluation all read them.
    """
    feats = stored(cancellation_features(rides).drop("customer_id", "ride_date", *RISK_CATEGORIES), "risk-features")
    stages, vecs = _categorical_stages(RISK_CATEGORIES)
    assembler = VectorAssembler(
        inputCols=vecs + ["log_prior_rides", "prior_cancel_rate", "has_history"], outputCol="features"
    )
    lr = LogisticRegression(maxIter=50, regParam=0.01, featuresCol="features", labelCol="label")
    model = Pipeline(stages=stages + [assembler, lr]).fit(feats.where(~F.col("held_out")))
    scored = model.transform(feats)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        scored.where(F.col("held_out"))
    )
    out = scored.select(
        "booking_id",
        "loaded_at",
        F.when(F.col("held_out"), F.lit("held_out")).otherwise(F.lit("train")).alias("split"),
        "cancelled_flag",
        vector_to_array(F.col("probability"))[1].alias("cancel_probability"),
    )
    return out, auc


# Booking value


VALUE_CATEGORIES = ["vehicle_type", "hour", "pickup_location", "drop_location"]


def booking_value_model(rides: DataFrame) -> tuple[DataFrame, float, float]:
    """Train a linear model of booking value and score every booking.

    Features: distance (with a flag where it is missing), vehicle type, its
    interaction with distance, hour, and pickup and drop place. Returns the
    scored bookings, the held-out RMSE and the RMSE of predicting the
    training mean, as a baseline.
    """
    feats = rides.withColumns(
        {
            "distance": F.coalesce(F.col("ride_distance"), F.lit(0.0)),
            "distance_missing": F.col("ride_distance").isNull().cast("double"),
            "held_out": held_out("booking_id"),
            **{f"{c}_label": _label(c) for c in VALUE_CATEGORIES},
        }
    )
    stages, vecs = _categorical_stages(VALUE_CATEGORIES)
    dist_vec = VectorAssembler(inputCols=["distance"], outputCol="distance_vec")
    interact = Interaction(inputCols=["vehicle_type_vec", "distance_vec"], outputCol="vehicle_distance")
    assembler = VectorAssembler(
        inputCols=vecs + ["distance", "distance_missing", "vehicle_distance"], outputCol="features"
    )
    lr = LinearRegression(featuresCol="features", labelCol="booking_value", regParam=0.1, maxIter=100)
    labelled = feats.where(F.col("booking_value").isNotNull())
    model = Pipeline(stages=stages + [dist_vec, interact, assembler, lr]).fit(labelled.where(~F.col("held_out")))
    scored = model.transform(feats)
    test = scored.where(F.col("held_out") & F.col("booking_value").isNotNull())
    rmse = RegressionEvaluator(labelCol="booking_value", predictionCol="prediction", metricName="rmse").evaluate(test)
    train_mean = labelled.where(~F.col("held_out")).agg(F.avg("booking_value")).first()[0]
    baseline = test.agg(F.sqrt(F.avg(F.pow(F.col("booking_value") - F.lit(train_mean), 2)))).first()[0]
    out = scored.select(
        "booking_id",
        "loaded_at",
        F.when(F.col("held_out"), F.lit("held_out")).otherwise(F.lit("train")).alias("split"),
        "booking_value",
        F.col("prediction").alias("predicted_value"),
    )
    return out, rmse, baseline


# Daily demand forecast


def daily_vehicle_counts(rides: DataFrame) -> tuple[DataFrame, Column]:
    """Bookings per vehicle type and day on a gap-free calendar shared by all types (0 where none).

    Returns the series and its last date (a scalar subquery). The calendar
    bounds come from the aggregated counts, so the bookings are scanned once.
    """
    counts = (
        rides.where(not_null("vehicle_type", "ride_date"))
        .groupBy("vehicle_type", "ride_date")
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    occurring = counts.where(F.col("rides") > 0)
    lo = occurring.agg(F.min("ride_date")).scalar()
    hi = occurring.agg(F.max("ride_date")).scalar()
    grid = occurring.select("vehicle_type").distinct().select(
        "vehicle_type", F.explode(F.sequence(lo, hi)).alias("ride_date")
    )
    daily = grid.join(counts, on=["vehicle_type", "ride_date"], how="left").select(
        "vehicle_type", "ride_date", F.coalesce("rides", F.lit(0)).cast("long").alias("rides")
    )
    return daily, hi


def seasonal_forecast(daily: DataFrame, end: Column, horizon: int = 28) -> DataFrame:
    """Forecast each type's bookings for the ``horizon`` days after ``end``, the last date of the series.

    Each future day gets the mean of its weekday over the whole series, scaled by the
    linear trend of the weekly totals at that day's week (never below zero). Weeks
    are counted back from ``end``; an incomplete first week takes no part in the trend.
    """
    weeks_back = F.floor(F.datediff(end, F.col("ride_date")) / 7)
    level = daily.groupBy("vehicle_type", F.weekday("ride_date").alias("_wd")).agg(F.avg("rides").alias("_level"))
    weekly = (
        daily.groupBy("vehicle_type", weeks_back.cast("double").alias("_week"))
        .agg(F.sum("rides").cast("double").alias("_total"), F.count(F.lit(1)).alias("_days"))
        .where(F.col("_days") == 7)
    )
    trend = weekly.groupBy("vehicle_type").agg(
        F.regr_slope("_total", "_week").alias("_slope"), F.avg("_week").alias("_mid"), F.avg("_total").alias("_mean")
    )
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_ahead")
    future = level.select("vehicle_type").distinct().select("vehicle_type", ahead).select(
        "vehicle_type",
        F.date_add(end, F.col("_ahead")).alias("ride_date"),
        (-F.ceil(F.col("_ahead") / 7)).cast("double").alias("_week"),
    )
    shift = F.try_divide(F.col("_slope") * (F.col("_week") - F.col("_mid")), F.col("_mean"))
    scale = F.greatest(F.lit(0.0), F.lit(1.0) + F.coalesce(shift, F.lit(0.0)))
    return (
        future.withColumn("_wd", F.weekday("ride_date"))
        .join(level, on=["vehicle_type", "_wd"], how="left")
        .join(trend, on="vehicle_type", how="left")
        .select(
            "vehicle_type",
            "ride_date",
            day_name("ride_date").alias("day_of_week"),
            (F.coalesce(F.col("_level"), F.lit(0.0)) * scale).alias("forecast_rides"),
        )
        .orderBy("vehicle_type", "ride_date")
    )


def daily_demand_forecast(rides: DataFrame, horizon: int = 28) -> DataFrame:
    """Daily bookings per vehicle type forecast for the ``horizon`` days after the data ends.

    The daily series (vehicle types times days) is checkpointed to the shared
    folder once, so the forecast steps read that small table instead of
    recomputing it from the bookings.
    """
    ensure_checkpoint_dir(rides.sparkSession)
    daily, _ = daily_vehicle_counts(rides)
    daily = daily.checkpoint()
    end = daily.agg(F.max("ride_date")).scalar()
    return seasonal_forecast(daily, end, horizon)
