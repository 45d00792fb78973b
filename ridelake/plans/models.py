"""Predictive models trained with Spark ML on time-split examples.

Every model is trained on the examples before a cut-off time and scored on
the rest; the fitted pipeline, its parameters and the test metric are
written next to each other so a run can be audited and reproduced.
Feature preparation is plain DataFrame code and training runs on the
executors (tree ensembles and linear models of ``pyspark.ml``).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import (HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.text import nfc
from ridelake.plans.silver import current_trips, silver_trips
from ridelake.plans.trip_reports import completed, minutes_between, zone_hourly_series_frame
from ridelake.session import checkpointed, run_dir
from ridelake.sources.tables import Tables


def record_model(spark: SparkSession, name: str, model, params: dict, metric: str,
                 value: float) -> str:
    """Save a fitted model with its parameters and test metric; return the folder."""
    folder = run_dir(spark, f"model_{name}")
    model.write().overwrite().save(f"{folder}/model")
    spark.createDataFrame(
        [(name, json.dumps(params, default=str), metric, float(value),
          dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "model string, params string, metric string, value double, trained_at timestamp",
    ).write.mode("overwrite").parquet(f"{folder}/metrics")
    return folder


def _time_features(df: DataFrame, ts: str) -> DataFrame:
    return (df.withColumn("hour", F.hour(ts).cast("double"))
            .withColumn("dow", F.dayofweek(ts).cast("double"))
            .withColumn("hour_sin", F.sin(F.col("hour") * 6.283185307179586 / 24))
            .withColumn("hour_cos", F.cos(F.col("hour") * 6.283185307179586 / 24)))


def _zone_features(df: DataFrame, zones: DataFrame) -> DataFrame:
    z = (zones.select("zone_id", "borough", "center_lat", "center_lon",
                                        F.coalesce("service_zone", F.lit("none"))
                                        .alias("service_zone")))
    pz = z.select(F.col("zone_id").alias("pickup_zone"), F.col("borough").alias("p_borough"),
                  F.col("center_lat").alias("p_lat"), F.col("center_lon").alias("p_lon"),
                  F.col("service_zone").alias("p_service"))
    dz = z.select(F.col("zone_id").alias("dropoff_zone"), F.col("borough").alias("d_borough"),
                  F.col("center_lat").alias("d_lat"), F.col("center_lon").alias("d_lon"),
                  F.col("service_zone").alias("d_service"))
    return (df.join(pz, "pickup_zone", "left").join(dz, "dropoff_zone", "left")
            .fillna({"p_borough": "none", "d_borough": "none", "p_service": "none",
                     "d_service": "none", "p_lat": 0.0, "p_lon": 0.0, "d_lat": 0.0,
                     "d_lon": 0.0}))


def _indexers(cols: list[str]) -> list:
    return [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cols]


TRIP_CUTOFF = "2026-03-15 00:00:00"


def trip_duration_model(spark: SparkSession, base: str) -> DataFrame:
    """Predict trip minutes at booking time from route, distance and time of day."""
    t = Tables(spark, base)
    columns = ["pickup_ts", "dropoff_ts", "distance_km", "pickup_zone", "dropoff_zone"]
    ex = (completed(silver_trips(t.trips, t.zones, columns))
          .filter((F.col("dropoff_ts") > F.col("pickup_ts"))
                  & (F.col("distance_km") > 0) & (F.col("distance_km") <= 500))
          .withColumn("label", minutes_between(F.col("pickup_ts"), F.col("dropoff_ts"))))
    ex = _zone_features(_time_features(ex, "pickup_ts"), t.zones).withColumn(
        "log_km", F.log1p("distance_km"))
    ex = checkpointed(ex.select("trip_id", "pickup_ts", "label", "distance_km", "log_km", "hour",
                                "dow", "hour_sin", "hour_cos", "pickup_zone", "dropoff_zone",
                                "p_lat", "p_lon", "d_lat", "d_lon", "p_borough", "d_borough",
                                "p_service", "d_service"))
    cut = F.lit(TRIP_CUTOFF).cast("timestamp")
    train, test = ex.filter(F.col("pickup_ts") < cut), ex.filter(F.col("pickup_ts") >= cut)
    cats = ["p_borough", "d_borough", "p_service", "d_service"]
    features = ["distance_km", "log_km", "hour", "dow", "hour_sin", "hour_cos", "p_lat", "p_lon",
                "d_lat", "d_lon"] + [f"{c}_ix" for c in cats]
    params = {"maxIter": 25, "maxDepth": 5, "stepSize": 0.15, "seed": 7}
    pipe = Pipeline(stages=_indexers(cats) + [
        VectorAssembler(inputCols=features, outputCol="features"),
        GBTRegressor(labelCol="label", featuresCol="features", **params)])
    model = pipe.fit(train)
    scored = model.transform(test)
    rmse = RegressionEvaluator(labelCol="label", predictionCol="prediction",
                               metricName="rmse").evaluate(scored)
    record_model(spark, "trip_duration", model, params, "test_rmse", rmse)
    return scored.select("trip_id", F.greatest(F.col("prediction"), F.lit(0.0))
                         .alias("predicted_minutes"))


def tip_propensity_model(spark: SparkSession, base: str) -> DataFrame:
    """Probability that a completed card or wallet trip is tipped."""
    t = Tables(spark, base)
    columns = ["pickup_ts", "payment_type", "tip_amount", "passenger_count", "distance_km",
               "pickup_zone", "dropoff_zone"]
    ex = (completed(silver_trips(t.trips, t.zones, columns))
          .filter(F.col("payment_type").isin("card", "wallet") & F.col("tip_amount").isNotNull())
          .withColumn("label", (F.col("tip_amount") > 0).cast("double"))
          .withColumn("passengers", F.coalesce("passenger_count", F.lit(1)).cast("double"))
          .withColumn("log_km", F.log1p(F.greatest("distance_km", F.lit(0.0)))))
    ex = _zone_features(_time_features(ex, "pickup_ts"), t.zones)
    ex = checkpointed(ex.select("trip_id", "pickup_ts", "label", "distance_km", "log_km", "hour",
                                "dow", "passengers", "payment_type", "p_lat", "p_lon", "d_lat",
                                "d_lon", "p_borough", "d_borough", "p_service", "d_service"))
    cut = F.lit(TRIP_CUTOFF).cast("timestamp")
    train, test = ex.filter(F.col("pickup_ts") < cut), ex.filter(F.col("pickup_ts") >= cut)
    cats = ["payment_type", "p_borough", "d_borough", "p_service", "d_service"]
    features = ["distance_km", "log_km", "hour", "dow", "passengers", "p_lat", "p_lon", "d_lat",
                "d_lon"] + [f"{c}_ix" for c in cats]
    params = {"maxIter": 25, "maxDepth": 4, "stepSize": 0.15, "seed": 7}
    pipe = Pipeline(stages=_indexers(cats) + [
        VectorAssembler(inputCols=features, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", **params)])
    model = pipe.fit(train)
    scored = model.transform(test).withColumn("p_tip", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_tip",
                                        metricName="areaUnderROC").evaluate(scored)
    record_model(spark, "tip_propensity", model, params, "test_auc", auc)
    return scored.select("trip_id", "p_tip")


PAYMENT_CUTOFF = "2026-03-01 00:00:00"


def card_sharing(payments: DataFrame, trips: DataFrame) -> DataFrame:
    """Per card: the number of distinct riders whose trips it paid, over all payments."""
    riders = (trips.filter(F.col("rider_id").isNotNull()).select("trip_id", "rider_id")
              .distinct())
    return (payments.select("card_hash", "trip_id").join(riders, "trip_id", "left")
            .groupBy("card_hash").agg(F.countDistinct("rider_id").alias("card_riders")))


def chargeback_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Chargeback risk of captured payments from payment, trip and card-sharing features."""
    t = Tables(spark, base)
    pays = t.payments
    distance = current_trips(t.trips.select("trip_id", "updated_at", "distance_km")).select(
        "trip_id", "distance_km")
    ex = (pays.filter((F.col("pay_status") == "captured") & F.col("chargeback").isNotNull())
          .join(card_sharing(pays, t.trips), "card_hash", "left")
          .join(distance, "trip_id", "left")
          .select("payment_id", "paid_at", F.col("chargeback").cast("double").alias("label"),
                  F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0)))
                  .alias("log_amount"),
                  (F.hour("paid_at") < 5).cast("double").alias("night"),
                  (F.coalesce("card_riders", F.lit(0)) >= 2).cast("double").alias("shared_card"),
                  F.coalesce("distance_km", F.lit(0.0)).alias("distance_km")))
    ex = checkpointed(ex)
    cut = F.lit(PAYMENT_CUTOFF).cast("timestamp")
    train, test = ex.filter(F.col("paid_at") < cut), ex.filter(F.col("paid_at") >= cut)
    # Chargebacks are rare (under 1%); a regularized logistic model over the
    # few signals that carry them (payment at night, a card shared by several
    # riders, large amounts, long trips) generalizes better than deep trees.
    features = ["log_amount", "night", "shared_card", "distance_km"]
    params = {"regParam": 0.01, "elasticNetParam": 0.0, "maxIter": 100, "standardization": True}
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        LogisticRegression(labelCol="label", featuresCol="features", **params)])
    model = pipe.fit(train)
    scored = model.transform(test).withColumn("risk", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="risk",
                                        metricName="areaUnderROC").evaluate(scored)
    record_model(spark, "chargeback_risk", model, params, "test_auc", auc)
    return scored.select("payment_id", "risk")


FEEDBACK_CUTOFF = "2026-03-15 00:00:00"


def rider_month(trips: DataFrame, riders: DataFrame, month: str) -> DataFrame:
    """Riders with a trip before ``month``, what was known of them then, and whether they churned.

    ``label`` is 1 for riders without a trip in the month.  Features look at
    trips before the month only; riders who aren't in ``riders`` are kept.
    """
    start = F.lit(month).cast("timestamp")
    before = F.col("pickup_ts") < start
    in_month = ~before & (F.col("pickup_ts") < F.add_months(F.lit(month).cast("date"), 1).cast("timestamp"))
    days_ago = (F.unix_micros(start) - F.unix_micros("pickup_ts")) / 8.64e10
    known = trips.groupBy("rider_id").agg(
        F.count(F.when(before, 1)).alias("n_before"), F.count(F.when(in_month, 1)).alias("n_in_month"),
        F.log1p(F.avg(F.when(before, F.col("fare_amount")))).alias("mean_fare"))
    signed_up = (F.unix_micros(start) - F.unix_micros("signup_ts")) / 8.64e10
    facts = riders.select("rider_id", F.log1p(F.greatest(signed_up, F.lit(0.0))).alias("member_for"),
                          F.col("home_zone").isNotNull().cast("double").alias("has_home"),
                          F.col("referred_by").isNotNull().cast("double").alias("referred"))
    # Trips per 30 days since records began, which compares months with shorter and longer histories.
    history = trips.filter(before).agg(F.max(days_ago)).first()[0] or 1.0
    rate = F.log1p(30.0 * F.col("n_before") / F.lit(history))
    return (known.filter("n_before > 0").withColumn("label", (F.col("n_in_month") == 0).cast("double"))
            .withColumn("trip_rate", rate)
            .join(facts, "rider_id", "left").fillna(0.0).select("rider_id", "label", *CHURN_FEATURES))


CHURN_FEATURES = ["trip_rate", "mean_fare", "member_for", "has_home", "referred"]


def rider_churn_model(spark: SparkSession, base: str) -> DataFrame:
    """Probability that a rider takes no trip in March 2026, learnt from February."""
    t = Tables(spark, base)
    trips = (completed(silver_trips(t.trips, t.zones, ["rider_id", "pickup_ts", "fare_amount"]))
             .filter("rider_id IS NOT NULL"))
    trips = checkpointed(trips)
    train, test = (checkpointed(rider_month(trips, t.riders, month)) for month in ("2026-02-01", "2026-03-01"))
    params = {"regParam": 0.01, "elasticNetParam": 0.0, "maxIter": 100, "standardization": True}
    model = Pipeline(stages=[VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features"),
                             LogisticRegression(labelCol="label", featuresCol="features", **params)]).fit(train)
    scored = model.transform(test).withColumn("p_churn", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_churn",
                                        metricName="areaUnderROC").evaluate(scored)
    record_model(spark, "rider_churn", model, params, "test_auc", auc)
    return scored.select("rider_id", "p_churn")


def feedback_stars_model(spark: SparkSession, base: str) -> DataFrame:
    """Predict a comment's stars from the words it uses, in any of four languages.

    Words are taken after NFC normalization and lower-casing, split on
    anything that is not a letter or digit, and hashed into a presence
    vector; a ridge regression over word presence learns which words go
    with high or low ratings in every language at once.
    """
    fb = Tables(spark, base).feedback
    ex = (fb.filter(F.col("stars").isNotNull() & F.col("comment").isNotNull())
          .select("feedback_id", "submitted_at", F.col("stars").cast("double").alias("label"),
                  F.lower(nfc(F.col("comment"))).alias("text"),
                  F.coalesce(F.lower(F.trim("lang")), F.lit("unknown")).alias("lang")))
    ex = checkpointed(ex)
    cut = F.lit(FEEDBACK_CUTOFF).cast("timestamp")
    train, test = ex.filter(F.col("submitted_at") < cut), ex.filter(F.col("submitted_at") >= cut)
    params = {"numFeatures": 1 << 16, "binary": True, "regParam": 0.02,
              "standardization": False, "maxIter": 50}
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+",
                       toLowercase=False),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=params["numFeatures"],
                  binary=params["binary"]),
        StringIndexer(inputCol="lang", outputCol="lang_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="lang_ix", outputCol="lang_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["tf", "lang_vec"], outputCol="features"),
        LinearRegression(labelCol="label", featuresCol="features", regParam=params["regParam"],
                         standardization=params["standardization"],
                         maxIter=params["maxIter"])])
    model = pipe.fit(train)
    scored = model.transform(test).withColumn(
        "predicted_stars", F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction"))))
    mae = RegressionEvaluator(labelCol="label", predictionCol="predicted_stars",
                              metricName="mae").evaluate(scored)
    record_model(spark, "feedback_stars", model, params, "test_mae", mae)
    return scored.select("feedback_id", "predicted_stars")


FORECAST_START = "2026-03-25 00:00:00"


def seasonal_average_forecast(series: DataFrame, start: str, fading: float = 0.8) -> DataFrame:
    """Forecast each hour as a mean of the same hour of the week in all earlier weeks.

    Only hours before ``start`` are used.  Each week counts ``fading`` times as
    much as the one after it, so the mean follows slow changes.
    """
    hw = (F.dayofweek("hour_start") * 24 + F.hour("hour_start")).alias("how")
    begin = F.lit(start).cast("timestamp")
    weeks_ago = F.floor((F.unix_timestamp(begin) - F.unix_timestamp("hour_start") - 1) / 604_800)
    recent = (series.filter(F.col("hour_start") < begin)
              .select("zone_id", hw, "n_trips", F.pow(F.lit(fading), weeks_ago).alias("weight"))
              .groupBy("zone_id", "how")
              .agg((F.sum(F.col("n_trips") * F.col("weight")) / F.sum("weight")).alias("predicted_trips")))
    target = (series.filter(F.col("hour_start") >= F.lit(start).cast("timestamp"))
              .select("zone_id", "hour_start", hw))
    return (target.join(recent, ["zone_id", "how"], "left")
            .select("zone_id", "hour_start",
                    F.coalesce("predicted_trips", F.lit(0.0)).alias("predicted_trips")))


def hourly_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Hourly completed trips per zone for the final week, from the weeks before it."""
    t = Tables(spark, base)
    cur = current_trips(t.trips.select("trip_id", "updated_at", "trip_status", "pickup_ts",
                                       "pickup_zone"))
    series = checkpointed(zone_hourly_series_frame(cur, t.zones).select("zone_id", "hour_start",
                                                                        "n_trips"))
    return seasonal_average_forecast(series, FORECAST_START)
