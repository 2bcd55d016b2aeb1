"""Restart-safe incremental import of flow CSV records into the typed flow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.session import state_dir
from flowforge.sources import flow_csv, incremental
from flowforge.sources.tables import read_table, table_path


def import_new_files(spark: SparkSession, records: DataFrame, store: str, file_col: str = "csv_file") -> DataFrame:
    """Import the records of files (by ``file_col``) not yet stored; one summary row per stored file.

    A file's rows are stored exactly as often as they arrive (its own repeated
    rows stay); a file already committed is never imported again.
    """
    def load(new: DataFrame):
        rows = flow_csv.import_flows(new)
        per_file = (rows.groupBy(file_col)
                    .agg(F.count(F.lit(1)).alias("rows_stored"),
                         F.count_if(F.col("is_attack") == 1).alias("n_attack")))
        return rows, per_file

    incremental.load_new_files(spark, store, records, file_col, load)
    files = incremental.committed(spark, store, "files")
    return files.select(file_col, F.col("rows_stored").cast("bigint"), F.col("n_attack").cast("bigint"))


def flow_csv_incremental_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental, restart-safe import of every flow record file; per file rows stored and attacks."""
    store = state_dir(spark, "flow_csv_import", table_path(data_dir, "flow_records"))
    return import_new_files(spark, read_table(spark, data_dir, "flow_records"), store)


FLOW_CSV_INCREMENTAL_IMPORT_SQL = """
SELECT csv_file, CAST(count(*) AS BIGINT) AS rows_stored,
  CAST(count(*) FILTER (WHERE lower(category) <> 'normal') AS BIGINT) AS n_attack
FROM flow_records GROUP BY csv_file"""
