"""Learned jobs: per-sensor anomaly scoring and an inspection-failure classifier.

Both learn from the facts with Spark aggregates and MLlib, so training and
scoring are distributed like every other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.columns import label
from lakeward.operators.latest import current_readings, once_per
from lakeward.session import checkpoint_dir
from lakeward.sources.tables import read_factory

ROBUST_SCALE = 1.4826  # MAD of a normal distribution is 0.6745 sigma
ANOMALY_THRESHOLD = 3.5
LOOKBACK_DAYS = 7


# ---------------------------------------------------------------- anomaly scoring

def sensor_profiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sensor: median value and median absolute deviation, learned from readings.

    Two sketch aggregates (median, then median of the deviations); both
    merge map-side, so a sensor with most of the readings costs the same
    memory as any other.
    """
    values = readings.select("sensor_id", F.col("value").cast("double").alias("v")).where(F.col("v").isNotNull())
    centre = values.groupBy("sensor_id").agg(F.percentile_approx("v", 0.5, accuracy).alias("median"),
                                             F.count("*").alias("n"))
    spread = (values.join(centre.select("sensor_id", "median"), "sensor_id")
                    .groupBy("sensor_id")
                    .agg(F.percentile_approx(F.abs(F.col("v") - F.col("median")), 0.5, accuracy).alias("mad")))
    return centre.join(spread, "sensor_id")


def score_readings(readings: DataFrame, profiles: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Robust z-score of every reading against its sensor's profile; NULL without a value or profile."""
    scale = F.greatest(F.col("mad") * F.lit(ROBUST_SCALE), F.lit(1e-9))
    scored = readings.join(profiles, "sensor_id", "left")
    score = F.abs(F.col("value").cast("double") - F.col("median")) / scale
    return (scored.withColumn("anomaly_score", score)
                  .withColumn("is_anomaly", F.col("anomaly_score") > F.lit(threshold))
                  .select("reading_id", "sensor_id", "machine_id", "reading_time", "value",
                          F.col("median").alias("expected_value"), F.col("mad").alias("typical_deviation"),
                          "anomaly_score", "is_anomaly"))


def reading_anomalies(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Learn each known sensor's normal level from its current readings and score them all."""
    cur = current_readings(readings, ["sensor_id", "machine_id", "reading_time", "value"])
    known = cur.join(sensors.select("sensor_id"), "sensor_id", "left_semi")
    return score_readings(cur, sensor_profiles(known))


def reading_anomaly_model(spark: SparkSession, base: str) -> DataFrame:
    return reading_anomalies(read_factory(spark, base, "sensor_readings"), read_factory(spark, base, "sensors"))


# ---------------------------------------------------------------- inspection failures

FEATURES = ["warning_readings", "critical_readings", "mean_value", "error_events", "maintenance_minutes",
            "stops"]


def daily_machine_facts(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Per machine and day: reading and event aggregates used as features."""
    cur = current_readings(readings, ["machine_id", "reading_time", "value", "status"])
    s = label("status")
    r = (cur.groupBy("machine_id", F.to_date("reading_time").alias("day"))
            .agg(F.count(F.when(s == "warning", 1)).alias("warning_readings"),
                 F.count(F.when(s == "critical", 1)).alias("critical_readings"),
                 F.sum(F.col("value").cast("double")).alias("_value_sum"),
                 F.count("value").alias("_values")))
    ev = once_per(events.select("event_id", "machine_id", "event_type", "event_time", "duration_minutes"), "event_id")
    t = label("event_type")
    e = (ev.groupBy("machine_id", F.to_date("event_time").alias("day"))
           .agg(F.count(F.when(t == "error", 1)).alias("error_events"),
                F.sum(F.when(t == "maintenance", F.col("duration_minutes"))).alias("maintenance_minutes"),
                F.count(F.when(t == "stop", 1)).alias("stops")))
    return r.join(e, ["machine_id", "day"], "full")


def inspection_features(inspections: DataFrame, readings: DataFrame, events: DataFrame,
                        lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """One row per inspection with facts of its machine over the previous ``lookback_days`` days.

    Each inspection is expanded to its lookback days and equi-joined with
    the per-(machine, day) facts, which avoids a range join between a busy
    machine's inspections and all of its readings.
    """
    iq = once_per(inspections.select("inspection_id", "machine_id", "inspection_time", "result"), "inspection_id")
    # an inspection without a result has no label: it is scored but not trained or evaluated on
    labelled = iq.withColumn("failed", (label("result") == "fail").cast("double"))
    days = labelled.withColumn("day", F.explode(F.sequence(F.date_sub(F.to_date("inspection_time"), lookback_days),
                                                            F.date_sub(F.to_date("inspection_time"), 1))))
    facts = daily_machine_facts(readings, events)
    joined = days.join(facts, ["machine_id", "day"], "left")
    agg = joined.groupBy("inspection_id", "machine_id", "inspection_time", "failed").agg(
        F.coalesce(F.sum("warning_readings"), F.lit(0)).cast("double").alias("warning_readings"),
        F.coalesce(F.sum("critical_readings"), F.lit(0)).cast("double").alias("critical_readings"),
        F.coalesce(F.sum("_value_sum") / F.nullif(F.sum("_values"), F.lit(0)), F.lit(0.0)).alias("mean_value"),
        F.coalesce(F.sum("error_events"), F.lit(0)).cast("double").alias("error_events"),
        F.coalesce(F.sum("maintenance_minutes"), F.lit(0)).cast("double").alias("maintenance_minutes"),
        F.coalesce(F.sum("stops"), F.lit(0)).cast("double").alias("stops"))
    return agg


def train_failure_model(features: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Fit a logistic regression on the earlier inspections; score every inspection.

    The split is by time: the last ``test_share`` of inspection times is
    held out. The features are written down first, as fitting reads them again and again.
    """
    checkpoint_dir(features.sparkSession)
    features = features.checkpoint()
    cutoff = features.approxQuantile("inspection_time_s", [1.0 - test_share], 0.001)[0]
    data = features.withColumn("split", F.when(F.col("inspection_time_s") < cutoff, "train").otherwise("test"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="failed", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(data.where((F.col("split") == "train") & F.col("failed").isNotNull()))
    scored = model.transform(data)
    return scored.select("inspection_id", "machine_id", "inspection_time", "failed", *FEATURES, "split",
                         vector_to_array("probability")[1].alias("failure_probability"))


def held_out_auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve over the held-out inspections; None without any."""
    test = scored.where((F.col("split") == "test") & F.col("failed").isNotNull())
    if test.isEmpty():
        return None
    return BinaryClassificationEvaluator(labelCol="failed", rawPredictionCol="failure_probability").evaluate(test)


def inspection_failure_model(spark: SparkSession, base: str) -> DataFrame:
    """Scored inspections of the failure model (train and held-out rows marked)."""
    feats = inspection_features(read_factory(spark, base, "quality_inspections"),
                                read_factory(spark, base, "sensor_readings"),
                                read_factory(spark, base, "production_events"))
    feats = feats.withColumn("inspection_time_s", F.unix_micros(F.col("inspection_time").cast("timestamp"))
                             .cast("double"))
    return train_failure_model(feats)
