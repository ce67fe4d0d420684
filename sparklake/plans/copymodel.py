"""A copy-duration model, to pack manifests under the copier's time limit.

Durations grow with object size and part count, and checksums and KMS keys
add overhead; noise is multiplicative.  A gradient-boosted tree ensemble is
fitted with Spark ML on the log of the duration, so predictions are always
positive and track the median duration of similar copies.  Training and
scoring are distributed; only the fitted trees live on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklake.functions.times import ntz
from sparklake.plans.copylog import is_success, load_log
from sparklake.sources.tables import distinct_rows

TRAIN_BEFORE = dt.datetime(2026, 11, 1)
FEATURES = ["log_size", "parts", "checksum_on", "kms_on", "size_gb", "size_gb_checksum"]


def copy_features(log: DataFrame) -> DataFrame:
    ok = distinct_rows(
        log.where(is_success(F.col("status")) & F.col("object_size").isNotNull() & F.col("execution_time").isNotNull()),
        "log_id", "logged_at", "execution_time", "object_size", "parts", "checksum_crc32c", "kms_key_arn",
    )
    size_gb = F.col("object_size").cast("double") / F.lit(1e9)
    checksum_on = F.col("checksum_crc32c").isNotNull().cast("double")
    return ok.select(
        "log_id", "logged_at", "execution_time",
        F.log1p(F.col("object_size").cast("double")).alias("log_size"),
        F.coalesce(F.col("parts"), F.lit(1)).cast("double").alias("parts"),
        checksum_on.alias("checksum_on"),
        F.col("kms_key_arn").isNotNull().cast("double").alias("kms_on"),
        size_gb.alias("size_gb"),
        (size_gb * checksum_on).alias("size_gb_checksum"),
    )


def fit_duration_model(train: DataFrame, seed: int = 7):
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="log_seconds", maxIter=50, maxDepth=5, seed=seed),
    ]
    return Pipeline(stages=stages).fit(train.withColumn("log_seconds", F.log("execution_time")))


def predict_durations(log: DataFrame, train_before: dt.datetime = TRAIN_BEFORE) -> DataFrame:
    """Fit on copies logged before ``train_before``, predict the rest."""
    feats = copy_features(log)
    cut = ntz(train_before)
    model = fit_duration_model(feats.where(F.col("logged_at") < cut))
    scored = model.transform(feats.where(F.col("logged_at") >= cut))
    return scored.select("log_id", F.exp("prediction").alias("predicted_seconds"))


def copy_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_durations(load_log(spark, tables_dir))
