"""Written intermediate tables and distributed ordering, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowforge.session import run_dir, ship_package


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later stages survive lost executors, every reader sees the same rows, and
    joins see real sizes and can split skewed keys.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_slices(df: DataFrame, name: str, *order: str) -> DataFrame:
    """``df`` cut into consecutive ranges of ``order``; column ``slice`` numbers the range.

    Running totals over the whole order are then a window inside each slice
    plus one small offset per slice, so no task sees a whole key.
    """
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in order])
    return stored(ranged.withColumn("slice", F.spark_partition_id()), name)


def before(*partition: str) -> Window:
    """The slices before this one, within ``partition``."""
    return Window.partitionBy(*partition).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)


def map_texts(df: DataFrame, key: Column | str, text: Column | str,
              compute: Callable[[list], list[pa.Array]], fields: str,
              as_text: bool = False) -> DataFrame:
    """One row per row of ``df``: its key as ``doc_id`` and the columns ``fields`` made from its text.

    ``compute`` gets the texts of a few hundred rows as UTF-8 bytes, or as strings if
    ``as_text`` (None for a missing text), and returns one Arrow array per field.
    """
    key = F.col(key) if isinstance(key, str) else key
    text = F.col(text) if isinstance(text, str) else text
    narrow = df.select(key.alias("doc_id"), text.alias("text"))
    if narrow.schema["text"].dataType.typeName() == "string" and not as_text:
        narrow = narrow.withColumn("text", F.col("text").cast("binary"))
    id_type = narrow.schema["doc_id"].dataType.simpleString()
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_bounded(batch):
                made = compute(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *made], ["doc_id", *names])

    schema = f"doc_id {id_type}, {fields}"
    names = [f.split()[0] for f in fields.split(", ")]
    return narrow.mapInArrow(run, schema)


def byte_bounded(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of a few rows, so that long texts don't pile up."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
