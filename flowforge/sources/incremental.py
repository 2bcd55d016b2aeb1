"""Restart-safe incremental loads: each input file lands exactly once.

A load writes its new rows and a per-file summary into a folder of its own and
then commits by creating one empty marker file with that folder's name in
``commits/``, which every file system and object store does as a whole or not
at all. Readers only look at folders with a marker: a run that stops before it
leaves nothing visible, and the next run loads those files again; a run that
stops after it has loaded them for good. Files are identified by a key column
(a path or file name); committed keys are skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.session import create_marker, list_names

COMMITS = "commits"
LOADS = "loads"


def committed(spark: SparkSession, store: str, part: str) -> DataFrame | None:
    """All committed rows of ``part`` (``rows`` or ``files``), or None before the first commit.

    Columns that only some loads have are missing in the others' rows.
    """
    runs = list_names(spark, f"{store}/{COMMITS}", prefix="run-")
    if not runs:
        return None
    return spark.read.option("mergeSchema", True).parquet(*[f"{store}/{LOADS}/{r}/{part}" for r in runs])


def load_new_files(spark: SparkSession, store: str, arriving: DataFrame, key: str,
                   load: Callable[[DataFrame], tuple[DataFrame, DataFrame]]) -> int:
    """Load the ``arriving`` files whose ``key`` is not committed yet; returns how many.

    ``load(new_files)`` returns ``(rows, files)``: the rows to store and one
    summary row per new file (with ``key``). Both are written and
    committed together.
    """
    done = committed(spark, store, "files")
    new = arriving if done is None else arriving.join(done.select(key).distinct(), key, "left_anti")
    n_new = new.select(key).distinct().count()
    if n_new == 0:
        return 0
    run = f"run-{uuid.uuid4().hex}"
    folder = f"{store}/{LOADS}/{run}"
    rows, files = load(new)
    rows.write.mode("errorifexists").parquet(f"{folder}/rows")
    files.write.mode("errorifexists").parquet(f"{folder}/files")
    create_marker(spark, f"{store}/{COMMITS}/{run}")
    return n_new


def empty_like(df: DataFrame) -> DataFrame:
    return df.limit(0)


__all__ = ["committed", "load_new_files", "empty_like"]
