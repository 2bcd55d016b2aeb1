"""Sums of many micro-batches are merged level by level, also across restarts."""

import pytest
from pyspark.sql import functions as F

from flowforge.streaming import upsert


@pytest.fixture()
def table(spark, scratch):
    """Made up: eleven files of keys and values, one batch each."""
    for n in range(11):
        spark.range(20).selectExpr(f"(id + {n}) % 7 as k", f"id * {n} as v").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    return f"{scratch}/in"


def summarise(batch):
    return batch.groupBy("k").agg(F.sum("v").alias("total"), F.max("v").alias("top"))


def test_stop_while_merging(spark, table, scratch, monkeypatch):
    sums = upsert.PartialSums(f"{scratch}/sums", ["k"], {"total": F.sum, "top": F.max}, "k bigint, total bigint, top bigint", fan_in=2)
    rows = lambda: spark.readStream.schema("k bigint, v bigint").option("maxFilesPerTrigger", 1).parquet(table)
    want = {tuple(r) for r in summarise(spark.read.parquet(table)).collect()}
    assert sums.read(spark).isEmpty()

    create_marker = upsert.create_marker

    def stop(session, path):
        if path.endswith("level=2/part=1.done"):
            raise RuntimeError("stopped")
        create_marker(session, path)

    monkeypatch.setattr(upsert, "create_marker", stop)
    with pytest.raises(Exception, match="stopped"):
        upsert.run_partial_sums(rows(), summarise, sums, f"{scratch}/checkpoint")
    halfway = sums.read(spark).count()
    assert halfway == 7 and not any("level=2/part=1" in part for part in sums.parts(spark))

    monkeypatch.setattr(upsert, "create_marker", create_marker)
    got = upsert.run_partial_sums(rows(), summarise, sums, f"{scratch}/checkpoint")
    assert {tuple(r) for r in got.collect()} == want
    assert [part.split("/sums/")[1] for part in sums.parts(spark)] == ["level=3/part=0", "level=1/part=4", "level=0/part=10"]
