"""Learned models on Spark ML: delivery duration, eventual churn and customer segments.

Features are built with DataFrame expressions and the models are fitted by
Spark ML's distributed estimators (linear and logistic regression, k-means),
so training data never leaves the executors. Each fit holds out a fixed
slice of keys (ids divisible by 10) and reports its quality on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.clock import days_between
from orderlens.plans.journeys import CHURN, plan_events
from orderlens.plans.loyalty import daily_items
from orderlens.session import shared_dir

HOLD_OUT_MODULUS = 10
CHURN_WINDOW_DAYS = 14
SEGMENTS = 4
SEED = 7


def _stored(features: DataFrame) -> DataFrame:
    """Checkpoint a per-key feature table into the shared folder: the fit, the
    scoring and the metrics each read it several times, and without this every
    pass would recompute the features from the raw feed."""
    shared_dir(features.sparkSession)
    return features.checkpoint(eager=True)


def held_out(key: str) -> F.Column:
    return (F.col(key) % HOLD_OUT_MODULUS) == 0


@dataclass
class FittedModel:
    model: PipelineModel
    metrics: DataFrame
    predictions: DataFrame


# Delivery duration ----------------------------------------------------------------

def duration_model(deliveries: DataFrame) -> FittedModel:
    """Minutes of a delivery from its distance, by least squares on completed
    deliveries; order ids divisible by 10 are held out."""
    rows = deliveries.select("order_id", "distance", "duration", "pickup_time") \
        .withColumn("km", F.col("distance").cast("double"))
    complete = rows.where(F.col("pickup_time").isNotNull() & F.col("distance").isNotNull()
                          & F.col("duration").isNotNull())
    train = complete.where(~held_out("order_id")).withColumn("label", F.col("duration").cast("double"))
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=["km"], outputCol="features"),
                                LinearRegression(featuresCol="features", labelCol="label")])
    model = pipeline.fit(train)
    scored = model.transform(rows.where(F.col("distance").isNotNull()))
    predictions = scored.select("order_id", "distance",
                                F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_minutes"))
    test = (predictions.join(complete.select("order_id", "duration"), "order_id", "inner")
            .where(held_out("order_id") & (F.col("duration") > 0)))
    train_mean = train.agg(F.avg("label")).scalar()
    metrics = test.agg(
        F.avg(F.abs(F.col("predicted_minutes") - F.col("duration"))).alias("heldout_mae"),
        F.avg(F.abs(train_mean - F.col("duration"))).alias("baseline_mae"),
        F.count(F.lit(1)).cast("long").alias("heldout_rows"))
    return FittedModel(model, metrics, predictions)


# Eventual churn -------------------------------------------------------------------

def churn_features(plan_changes: DataFrame, window_days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """Per subscriber still active ``window_days`` after their first event: the
    plan held then, the changes made so far and the days until the first change,
    with ``label`` = 1 when the history later reaches churn."""
    events = plan_events(plan_changes)
    first = events.groupBy("customer_id").agg(F.min("start_time").alias("first_start"))
    rows = events.join(first, "customer_id", "inner").withColumn(
        "day", days_between("first_start", "start_time"))
    early = F.col("day") < window_days
    per_customer = rows.groupBy("customer_id").agg(
        F.max(F.when(early, F.struct("start_time", "seq", "plan_name"))).alias("_at_cutoff"),
        F.count_if(early).alias("early_events"),
        F.min(F.when(F.col("day") > 0, F.col("day"))).alias("_first_change"),
        F.max(F.col("plan_name") == CHURN).cast("int").alias("label"))
    active = per_customer.where(F.col("_at_cutoff.plan_name") != CHURN)
    return active.select(
        "customer_id", F.col("_at_cutoff.plan_name").alias("plan_at_cutoff"),
        F.col("early_events").cast("double").alias("early_events"),
        F.least(F.coalesce(F.col("_first_change"), F.lit(window_days)), F.lit(window_days))
        .cast("double").alias("days_to_first_change"),
        F.col("label").cast("double").alias("label"))


def churn_model(plan_changes: DataFrame, window_days: int = CHURN_WINDOW_DAYS) -> FittedModel:
    """Logistic regression of eventual churn on the early plan history;
    customer ids divisible by 10 are held out and scored by ROC AUC."""
    features = _stored(churn_features(plan_changes, window_days))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="plan_at_cutoff", outputCol="plan_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["plan_index"], outputCols=["plan_vector"], handleInvalid="keep"),
        VectorAssembler(inputCols=["plan_vector", "early_events", "days_to_first_change"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)])
    model = pipeline.fit(features.where(~held_out("customer_id")))
    scored = model.transform(features)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    test = scored.where(held_out("customer_id"))
    metrics = test.agg(F.count(F.lit(1)).cast("long").alias("heldout_rows"),
                       F.avg("label").alias("heldout_churn_rate"))
    metrics = metrics.withColumn("heldout_auc", F.lit(float(auc.evaluate(test))))
    predictions = scored.select(
        "customer_id", "plan_at_cutoff",
        vector_to_array("probability")[1].alias("churn_probability"),
        (F.col("prediction") == 1.0).alias("predicted_churn"),
        (F.col("label") == 1.0).alias("churned"), held_out("customer_id").alias("held_out"))
    return FittedModel(model, metrics, predictions)


# Customer segments -----------------------------------------------------------------

def rfm(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """Recency (days before the last purchase date in the data), frequency
    (visit days) and monetary value (spend) of every customer with a priced purchase."""
    items = daily_items(purchases, dishes)
    last_day = items.agg(F.max("order_date")).scalar()
    per_customer = items.groupBy("customer_id").agg(
        F.max("order_date").alias("last_visit"),
        F.count_distinct("order_date").alias("frequency"),
        F.sum(F.col("items") * F.col("price")).alias("monetary"))
    return per_customer.select(
        "customer_id", F.datediff(last_day, F.col("last_visit")).cast("long").alias("recency_days"),
        F.col("frequency").cast("long"), F.col("monetary").cast("long"))


def customer_segments(purchases: DataFrame, dishes: DataFrame, k: int = SEGMENTS) -> FittedModel:
    """k-means on standardised recency, frequency and log spend."""
    features = rfm(purchases, dishes).withColumn("log_monetary", F.log1p("monetary"))
    features = _stored(features)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["recency_days", "frequency", "log_monetary"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", k=k, seed=SEED, predictionCol="segment")])
    model = pipeline.fit(features)
    scored = model.transform(features)
    predictions = scored.select("customer_id", "recency_days", "frequency", "monetary",
                                F.col("segment").cast("int"))
    metrics = predictions.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_frequency"), F.avg("monetary").alias("avg_monetary"))
    return FittedModel(model, metrics, predictions)
