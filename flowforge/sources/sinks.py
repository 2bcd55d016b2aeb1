"""Writers for feature tables: Snappy Parquet, gzip CSV, split folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str) -> None:
    """Snappy-compressed Parquet, replacing what is at ``path``."""
    df.write.mode("overwrite").parquet(path, compression="snappy")


# Spark's CSV writer cuts blanks off text unless told not to.
KEEP_BLANKS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_gz(df: DataFrame, path: str) -> None:
    """Gzip-compressed CSV with a header line per file."""
    df.write.mode("overwrite").csv(path, header=True, compression="gzip", **KEEP_BLANKS)


def write_split(df: DataFrame, path: str, split_col: str = "split") -> None:
    """Parquet with one folder per split value (``split=train`` ...)."""
    df.write.mode("overwrite").partitionBy(split_col).parquet(path, compression="snappy")
