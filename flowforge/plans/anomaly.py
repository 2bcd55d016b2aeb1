"""Anomaly and attack classification jobs over the flow table; anomaly features are its min-max scaled columns, missing as 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowforge.operators import anomaly, classifier, cleaning, rolling, scaling
from flowforge.plans.etl import packet_flow_table
from flowforge.plans.flow_batch import minmax_scaled_batch
from flowforge.session import run_dir
from flowforge.sources.packet_export import type_packets
from flowforge.sources.tables import read_table


def _features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    scaled = minmax_scaled_batch(spark, data_dir)
    cols = [c for c in scaled.columns if c != "session_id"]
    return anomaly.feature_frame(scaled, "session_id", cols), cols


def isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation forest (100 trees, 256 rows, depth 8, seed 0); the 10% most isolated are -1."""
    feats, cols = _features(spark, data_dir)
    feats = feats.persist()
    forest = anomaly.fit_isolation_forest(feats, "session_id", cols)
    scored = anomaly.isolation_scores(feats, "session_id", cols, forest).persist()
    return anomaly.flag_top_fraction(scored, "session_id", "score", 0.1).select("session_id", "score", "label")


def kmeans_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 5, seed 42) cluster and distance to the cluster mean per flow."""
    feats, cols = _features(spark, data_dir)
    return anomaly.kmeans_scores(feats, "session_id", cols)


def pca_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruction error from the top 3 principal components per flow."""
    feats, cols = _features(spark, data_dir)
    return anomaly.pca_scores(feats, "session_id", cols)


def attack_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flow's attack category as told by a model that has not seen the flow.

    The run's folder gets the predictions, precision and recall per label, and a
    model of all flows for scoring new ones.
    """
    flows = read_table(spark, data_dir, "flow_batch")
    told, model = classifier.cross_predict(flows, "session_id", "label", scaling.scaled_columns(flows))
    out = run_dir(spark, "attack_classifier")
    told.write.parquet(f"{out}/predictions")
    told = spark.read.schema(told.schema).parquet(f"{out}/predictions")
    classifier.quality(told, "label").write.parquet(f"{out}/quality")
    if model:
        model.save(f"{out}/model")
    return told


def rolling_attack_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour's sessions judged by a model that has learned only from flows that ended before the hour.

    The run's folder gets the predictions, and precision and recall per hour and label.
    """
    flows = cleaning.drop_incomplete(packet_flow_table(type_packets(read_table(spark, data_dir, "packet_fields"))))
    told = rolling.predict_hours(flows, "session_id", "label", scaling.scaled_columns(flows))
    out = run_dir(spark, "rolling_attack_detection")
    told.write.parquet(f"{out}/predictions")
    told = spark.read.schema(told.schema).parquet(f"{out}/predictions")
    classifier.quality(told, "label", by=["hour"]).write.parquet(f"{out}/quality")
    return told
