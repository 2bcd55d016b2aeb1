"""How many different sources reach a host, from small summaries kept per host and minute.

A summary holds the number of flows and a HyperLogLog sketch of their sources. Summaries
of several loads add up, so late flows are simply summarised on their own and stored
beside the others. Any longer span is answered from the summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowforge.functions.parse import blank_to_null, nan_to_null
from flowforge.operators.analytics import minute_of

# 2^13 registers: a standard error of about 1%. A sketch takes 8 KiB at most, and a few bytes for few sources.
SKETCH_BITS = 13


def source_summaries(records: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Per destination and minute: ``daddr, minute, flows, sources``, the last one a sketch of the source addresses.

    Records without a start time or destination are left out; those without a source count as flows only.
    """
    placed = (records.select("daddr", minute_of(nan_to_null("stime")).alias("minute"), blank_to_null("saddr").alias("saddr"))
              .where(F.col("minute").isNotNull() & blank_to_null("daddr").isNotNull()))
    return placed.groupBy("daddr", "minute").agg(F.count(F.lit(1)).alias("flows"),
                                                 F.hll_sketch_agg("saddr", sketch_bits).alias("sources"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per destination and minute from those of several loads."""
    return summaries.groupBy("daddr", "minute").agg(F.sum("flows").alias("flows"),
                                                    F.hll_union_agg("sources").alias("sources"))


def rolling_sources(summaries: DataFrame, minutes: int = 60) -> DataFrame:
    """Per summary: ``flows`` (exact) and ``sources`` (estimated) of its minute and the ``minutes`` - 1 before it.

    Time is cut into blocks as long as the span. A span then is the end of one block and the start of
    the next: the sketches are added up once towards either side of every block edge, and two of these sums
    make an answer, however long the span. Each block is a group of its own with at most
    2 x ``minutes`` rows, so a host that is always under attack is spread over all tasks.
    """
    block = F.floor(F.col("minute") / F.lit(minutes)).cast("bigint")
    sides = F.explode(F.array(F.struct(block.alias("block"), F.lit(False).alias("before")),
                              F.struct((block + 1).alias("block"), F.lit(True).alias("before"))))
    rows = summaries.select("*", sides.alias("side")).select("daddr", "minute", "flows", "sources", "side.*").repartition("daddr", "block")
    towards_edge = (Window.partitionBy("daddr", "block", "before")
                    .orderBy(F.when(F.col("before"), -F.col("minute")).otherwise(F.col("minute")))
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    span = Window.partitionBy("daddr", "block").orderBy("minute").rangeBetween(1 - minutes, Window.currentRow)
    summed = (rows.withColumn("upto", F.hll_union_agg("sources").over(towards_edge))
              .withColumn("oldest", F.first(F.struct("before", "upto")).over(span))
              .withColumn("flows", F.sum("flows").over(span)))
    both = F.when(F.col("oldest.before"), F.hll_union("oldest.upto", "upto")).otherwise(F.col("upto"))
    return summed.where(~F.col("before")).select("daddr", "minute", "flows", F.hll_sketch_estimate(both).alias("sources"))
