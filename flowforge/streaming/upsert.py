"""Streaming aggregations with exactly-once, restart-safe results and no lateness limit.

Every micro-batch is summed up on its own and written to ``<sink>/level=0/part=<id>``. A batch that is
replayed after a restart replaces its folder, and the checkpoint folder holds the offsets,
so each input row counts once. Counts, sums, minima and maxima merge in any order: the
current value of a group is the merge of its parts (``PartialSums.read``). No state is held in memory and no
watermark is needed, so rows may arrive in any order and however late.

Whenever ``FAN_IN`` parts of a level are complete, they are merged into one part of the next level. A reader
takes the highest level that covers a batch, so after 10,000 batches it reads some dozens of parts, and each
sum has been rewritten three times at most. A merged part counts once its marker file exists; a run stopped
before that repeats the merge with the replayed batch. Parts that were merged stay where they are.

Groups are kept at the finest key that a result needs (for example source x minute x
destination); distinct counts are then plain aggregations over those rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from flowforge.session import create_marker, exists, list_names
from flowforge.sources.tables import read_table, table_path

FILES_PER_BATCH = 1000
FAN_IN = 32


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table, one file or a folder of part files, as a stream (new files are new rows)."""
    schema = read_table(spark, data_dir, name).schema
    # A file stream takes a single file only by a pattern; this one matches nothing but the table.
    pattern = table_path(data_dir, name)[:-1] + "[t]"
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(pattern))


@dataclass(frozen=True)
class PartialSums:
    """Sums per ``key`` in the folder ``sink``: how each column's parts merge, and the columns as a schema string."""

    sink: str
    key: Sequence[str]
    merges: dict[str, Callable[[str], Column]]
    schema: str
    fan_in: int = FAN_IN

    def _part(self, level: int, number: int) -> str:
        return f"{self.sink}/level={level}/part={number}"

    def _merge(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        parts = spark.read.schema(self.schema).parquet(*paths)
        return parts.groupBy(*self.key).agg(*[merge(c).alias(c) for c, merge in self.merges.items()])

    def add(self, sums: DataFrame, batch_id: int) -> None:
        """Store the sums of one micro-batch and merge the levels that it completes."""
        sums.write.mode("overwrite").parquet(self._part(0, batch_id))
        level, number = 0, batch_id
        while (number + 1) % self.fan_in == 0:
            children = [self._part(level, n) for n in range(number + 1 - self.fan_in, number + 1)]
            level, number = level + 1, number // self.fan_in
            self._merge_into(sums.sparkSession, children, self._part(level, number))

    def _merge_into(self, spark: SparkSession, children: Sequence[str], target: str) -> None:
        if not exists(spark, f"{target}.done"):
            self._merge(spark, children).write.mode("overwrite").parquet(target)
            create_marker(spark, f"{target}.done")

    def parts(self, spark: SparkSession) -> list[str]:
        """The fewest stored parts that hold every batch once."""
        found: list[str] = []
        covered = 0  # batches below this number are in ``found``
        for level in range(len(list_names(spark, self.sink, prefix="level=")) - 1, -1, -1):
            names = list_names(spark, f"{self.sink}/level={level}", prefix="part=")
            width = self.fan_in ** level
            complete = [n for n in names if n.endswith(".done")] if level else names
            numbers = sorted(int(n.removeprefix("part=").removesuffix(".done")) for n in complete)
            numbers = [n for n in numbers if n * width >= covered]
            found += [self._part(level, n) for n in numbers]
            covered = (numbers[-1] + 1) * width if numbers else covered
        return found

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key over all batches."""
        parts = self.parts(spark)
        return self._merge(spark, parts) if parts else spark.createDataFrame([], self.schema)


def run_partial_sums(rows: DataFrame, summarise: Callable[[DataFrame], DataFrame], sums: PartialSums,
                     checkpoint: str) -> DataFrame:
    """Add ``summarise(micro-batch)`` for all available input to ``sums``; returns the merged sums."""
    query = (rows.writeStream.foreachBatch(lambda batch, batch_id: sums.add(summarise(batch), batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return sums.read(rows.sparkSession)
