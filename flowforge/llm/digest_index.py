"""Exact deduplication of texts against a persistent, bucketed index of digests."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.llm.storage import stored
from flowforge.session import list_names

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with every run of white space as one space; a missing text is empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


class DigestIndex:
    """A table of digests seen so far, bucketed and sorted by digest, kept at ``path``.

    Opening the same path later, also from another session, continues the
    index with the number of buckets that it began with. Its side of every join
    needs no shuffle, since the files are already bucketed.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None, id_type: str = "bigint"):
        self.spark = spark
        self.table = f"digests_{uuid.uuid4().hex}"
        begun = list_names(spark, path, prefix="buckets-")
        self.buckets = (int(begun[0].removeprefix("buckets-")) if begun
                        else buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}/buckets-{self.buckets}'")

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Decide about every row of ``docs`` and append its new texts to the index.

        Returns ``doc_id, keep_id, group_size, kept, text_sha256``. A text the
        index already holds keeps the document that brought it; of new equal
        texts the row with the smallest id stays. ``group_size`` counts the rows of
        this batch with that text. A batch sent again after a failure gets the
        same decisions. Rows without an id are kept only if no row of their
        group has one; repeated rows share one decision. An empty batch gives
        no rows.
        """
        digests = stored(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest")),
                         "digests")
        groups = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"),
                                                      F.count("*").alias("group_size")), "digest-groups")
        index = self.spark.table(self.table)
        (groups.join(index, "digest", "left_anti").select("digest", F.col("first_id").alias("keep_id"))
         .repartition(self.buckets, "digest").sortWithinPartitions("digest")
         .write.insertInto(self.table))
        keepers = stored(groups.join(self.spark.table(self.table), "digest")
                         .select("digest", "keep_id", "group_size"), "digest-keepers")
        return digests.join(keepers, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))

    def close(self) -> None:
        """Forget the table's name in this session; the files at its path stay."""
        self.spark.sql(f"DROP TABLE {self.table}")
