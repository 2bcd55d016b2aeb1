"""End-to-end feature jobs: packets or flow records -> cleaned, scaled feature table + scaler + report.

Each job writes four outputs under its output folder:

* ``flows/``     the feature table as Snappy Parquet;
* ``flows_csv/`` the same rows as gzip CSV with a header;
* ``scaler/``    the fitted scaler as a table (one row per scaled column);
* ``report/``    the one-row run report as CSV;

plus ``quarantine/`` with the flows cleaning dropped and why. The job
returns the report. The labelled flow table is checkpointed once (a reliable
checkpoint in the shared folder, so a lost executor does not send the job back
to the packets), then every statistics pass reads that copy.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.functions.flow import attack_flag, label_from_name
from flowforge.operators import cleaning, flows as flow_ops, scaling
from flowforge.operators.report import etl_report, save_report
from flowforge.session import cut_lineage, run_dir
from flowforge.sources import flow_csv, sinks
from flowforge.sources.packet_export import type_packets
from flowforge.sources.tables import read_table


def label_flows(flows: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Add ``label`` (attack class from the first packet's file name) and ``is_attack``."""
    return (flows.withColumn("label", label_from_name(name_col))
            .withColumn("is_attack", attack_flag(F.col("label"))))


def feature_job(flows: DataFrame, out_dir: str, method: str = scaling.MINMAX,
                exclude: Iterable[str] = scaling.FLOW_EXCLUDE, protect: Iterable[str] = ()) -> DataFrame:
    """Clean, scale and write a labelled flow table; returns the run report.

    Cleaning drops incomplete flows, fills gaps with exact medians (truncated
    in integer columns) and drops constant numeric columns; scaling fits on the
    cleaned rows and excludes identifiers, label and times.
    """
    if method not in scaling.METHODS:
        raise ValueError(f"unknown scaling method {method!r}")
    spark = flows.sparkSession
    base = cut_lineage(flows)
    cleaning.validity(base).where(~F.col("kept")).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    cleaned, _, _ = cleaning.clean_flows(base, protect=protect)
    scaled, scaler = scaling.scale(cleaned, method, exclude)
    sinks.write_parquet(scaled, f"{out_dir}/flows")
    final = spark.read.parquet(f"{out_dir}/flows")
    sinks.write_csv_gz(final, f"{out_dir}/flows_csv")
    scaling.save_scaler(scaler, f"{out_dir}/scaler")
    report = etl_report(final, method)
    save_report(report, f"{out_dir}/report")
    return spark.read.schema(report.schema).csv(f"{out_dir}/report", header=True)


def packet_flow_table(packets: DataFrame, label: bool = True, entropy_scope: str = "flow") -> DataFrame:
    """Typed packets -> 50-column flow table, labelled by file name unless ``label`` is off.

    ``entropy_scope='table'`` computes the flag entropy over the flags of all flows together instead of per flow;
    cleaning then drops the column, since it has one value.
    """
    if entropy_scope not in ("flow", "table"):
        raise ValueError(f"entropy_scope must be 'flow' or 'table', not {entropy_scope!r}")
    flows = flow_ops.flow_table(packets)
    if entropy_scope == "table":
        flows = flow_ops.with_table_flag_entropy(cut_lineage(flows))
    return label_flows(flows) if label else flows


def packet_export_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packet field export -> sessions -> labelled flow features -> clean, scale, write; the report."""
    packets = type_packets(read_table(spark, data_dir, "packet_fields"))
    return feature_job(packet_flow_table(packets), run_dir(spark, "packet_export_etl"))


def flow_csv_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow records -> rename, type, flag -> clean, scale, write; the report. No flow features derived."""
    flows = flow_csv.import_flows(read_table(spark, data_dir, "flow_records"))
    return feature_job(flows, run_dir(spark, "flow_csv_etl"))
