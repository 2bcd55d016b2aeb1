"""Jobs over folders of text files: flow-meter CSV files and packet field exports as they lie on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.plans.flow_records import IMPORT_COLUMNS
from flowforge.session import run_dir
from flowforge.sources import delimited, flow_csv, packet_export
from flowforge.sources.tables import read_table


def import_flow_files(files: DataFrame, problems_path: str) -> DataFrame:
    """Typed flows of all ``.csv`` and ``.csv.gz`` files; files without rows are listed at ``problems_path``."""
    lines, problems = delimited.read_lines(files, r"\.csv(\.gz)?$", [*flow_csv.RENAMES, "rate"], ("", "NA", "NaN"))
    problems.write.parquet(problems_path)
    flows = flow_csv.import_flows(lines.withColumn("csv_file", delimited.file_name()))
    return flows.withColumn("rate", flow_csv.nan_to_null(F.col("rate").try_cast("double")))


def import_export_files(files: DataFrame, problems_path: str) -> DataFrame:
    """Typed packets of all ``.csv`` packet exports, with ``path``; files without packets are listed at ``problems_path``."""
    lines, problems = delimited.read_lines(files, r"\.csv$", packet_export.EXPORT_FIELDS)
    problems.write.parquet(problems_path)
    if lines.isEmpty():
        raise ValueError("the packet exports hold no packets")
    capture = F.regexp_replace(delimited.file_name(), r"\.csv$", "")
    return packet_export.type_packets(lines.withColumn("source_file", capture).withColumnRenamed("line", "pkt_seq"),
                                      keep=("path",))


def flow_csv_folder_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed flow table from a folder of flow CSV files with differing headers.

    Files that are empty or don't unpack are listed apart, under the run's folder.
    """
    flows = import_flow_files(read_table(spark, data_dir, "flow_csv_files"),
                              run_dir(spark, "flow_csv_folder_import") + "/bad_files")
    return flows.select(*IMPORT_COLUMNS[:-1], "rate", "csv_file")


def packet_export_folder_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed packets from a folder of packet field exports, one text file per capture."""
    return import_export_files(read_table(spark, data_dir, "packet_export_files"),
                               run_dir(spark, "packet_export_folder_import") + "/bad_files")
