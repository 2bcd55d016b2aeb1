"""Training data for detectors: sets whose fills, columns and scaling are fitted on training flows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.operators import cleaning, scaling, splitting
from flowforge.operators.report import etl_report, save_report
from flowforge.plans.etl import packet_flow_table
from flowforge.session import cut_lineage, run_dir
from flowforge.sources import sinks
from flowforge.sources.packet_export import type_packets
from flowforge.sources.tables import read_table

SETS = ("train", "val", "test")


def prepare_sets(split: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """``(flows, scaler, constant)``: flows of all sets, filled and scaled by what the rows with ``split`` = train show.

    Gaps get the median of the training flows, and a column without values there is missing in all sets. Columns that are
    constant over the training flows are named, not dropped. ``split`` should be stored: this runs a few statistics jobs over it.
    """
    in_train = F.col("split") == "train"
    fills, constant = cleaning.fit_cleaning(split, in_train)
    filled = cleaning.fill_with(split, fills)
    scaler = scaling.fit_scaler(filled.where(in_train), scaling.scaled_columns(filled)).collect()
    unknown = {r["column"]: F.lit(None).cast("double") for r in scaler if r["all_na"]}
    scaled = scaling.apply_scaler(filled, scaler).withColumns(unknown)
    return scaled, split.sparkSession.createDataFrame(scaler, scaling.SCALER_SCHEMA), constant


def write_sets(flows: DataFrame, scaler: DataFrame, constant: list[str], out_dir: str) -> None:
    """Each set as Parquet (``sets/split=train``) and gzip CSV (``csv/train``), the scaler, and the report as CSV."""
    sinks.write_split(flows.drop(*constant), f"{out_dir}/sets")
    stored = flows.sparkSession.read.schema(flows.drop(*constant).schema).parquet(f"{out_dir}/sets")
    for name in SETS:
        sinks.write_csv_gz(stored.where(F.col("split") == name).drop("split"), f"{out_dir}/csv/{name}")
    scaling.save_scaler(scaler.where(~F.col("column").isin(constant)), f"{out_dir}/scaler")
    save_report(etl_report(stored.drop("split"), scaling.MINMAX), f"{out_dir}/report")


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets -> labelled flows -> train, validation and test sets (70/15/15 per label), written with scaler and report.

    Returns every flow's set and four of its scaled columns.
    """
    flows = packet_flow_table(type_packets(read_table(spark, data_dir, "packet_fields")))
    kept = cut_lineage(cleaning.nan_as_missing(cleaning.drop_incomplete(flows)))
    split = cut_lineage(splitting.stratified_split(kept, ["session_id"], "label"))
    scaled, scaler, constant = prepare_sets(split)
    write_sets(scaled, scaler, constant, run_dir(spark, "training_dataset"))
    return scaled.select("session_id", "label", "split", "duration", "pkt_count", "byte_count", "mean_win_size")
