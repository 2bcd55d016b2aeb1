"""Attack detection as in live operation: each hour's flows are judged by what was known before the hour began.

The model is a naive Bayes classifier over binned features. All it needs are counts per label, feature and bin, and those
of an hour add to the ones before it, so one pass over the flows gives the model of every hour; nothing is trained again.
Bins are fixed steps of magnitude with one for missing values, so there is no scaling or filling to fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowforge.functions.parse import nan_to_null
from flowforge.session import cut_lineage

BINS_PER_DOUBLING = 2
MISSING_BIN = -(2 ** 31)
# Features repeat each other, so each counts for less than an independent one would.
FEATURE_WEIGHT = 0.3
# Log probabilities are added up as whole millionths, so that the order of rows does not matter.
UNIT = 1_000_000


def magnitude_bin(value: Column) -> Column:
    """Number of the value's bin: by sign and half powers of two, 0 for zero."""
    size = F.floor(F.log2(F.abs(value)) * BINS_PER_DOUBLING).cast("int") + 5000
    return F.when(value.isNull(), MISSING_BIN).when(value == 0, 0).otherwise(F.signum(value).cast("int") * size)


def _known_before(counts: DataFrame, asked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``asked`` (``hour`` and keys) with ``n``, the sum of the counts up to that hour."""
    upto = Window.partitionBy(*keys).orderBy("hour").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = counts.withColumn("asked", F.lit(False)).unionByName(asked.withColumns({"n": F.lit(0).cast("bigint"), "asked": F.lit(True)}))
    return both.withColumn("n", F.sum("n").over(upto)).where("asked").drop("asked")


def predict_hours(flows: DataFrame, id_col: str, label_col: str, cols: Sequence[str]) -> DataFrame:
    """``id, hour, label, predicted_label, confidence`` per flow, told from flows that ended before its ``hour`` began.

    ``hour`` is that of ``flow_start``. Without earlier labelled flows both results are missing. Ties go to the first label by name.
    """
    features = F.array(*[F.struct(F.lit(i).alias("feature"), magnitude_bin(nan_to_null(F.col(f"`{c}`").cast("double"))).alias("bin"))
                         for i, c in enumerate(cols)])
    binned = cut_lineage(flows.select(id_col, F.col(label_col).alias("label"), F.floor(F.col("flow_start") / 3600).cast("bigint").alias("hour"),
                                      (F.floor(F.col("flow_end") / 3600) + 1).cast("bigint").alias("known"), features.alias("features")))
    learned = binned.where(F.col("label").isNotNull() & F.col("known").isNotNull())
    labels = sorted(r[0] for r in learned.select("label").distinct().collect())
    each_label = F.explode(F.array(*[F.lit(name) for name in labels]).cast("array<string>")).alias("label")

    per_label = learned.groupBy(F.col("known").alias("hour"), "label").agg(F.count(F.lit(1)).alias("n"))
    totals = _known_before(per_label, binned.select("hour").distinct().select("hour", each_label), ["label"]).withColumnRenamed("n", "total")
    per_bin = (learned.select(F.col("known").alias("hour"), "label", F.inline("features"))
               .groupBy("hour", "label", "feature", "bin").agg(F.count(F.lit(1)).alias("n")))
    bins = binned.select("hour", F.inline("features")).distinct()
    found = _known_before(per_bin, bins.select("*", each_label), ["label", "feature", "bin"]).join(totals, ["hour", "label"])
    # One more flow in a bin of its own keeps unseen values possible.
    chance = F.log((F.col("n") + 0.1) / (F.col("total") + 1.0)) * FEATURE_WEIGHT

    def units(x: Column) -> Column:
        return F.round(x * UNIT).cast("bigint")

    def side_by_side(rows: DataFrame, keys: Sequence[str], value: Column, prefix: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.max(F.when(F.col("label") == name, value)).alias(f"{prefix}{i}") for i, name in enumerate(labels)])

    if not labels:
        return binned.select(id_col, "hour", "label", F.lit(None).cast("string").alias("predicted_label"), F.lit(None).cast("double").alias("confidence"))
    model = side_by_side(found, ["hour", "feature", "bin"], units(chance), "f")
    priors = side_by_side(totals.where("total > 0"), ["hour"], units(F.log("total")), "p")
    sums = (binned.select(id_col, "hour", F.inline("features")).join(model, ["hour", "feature", "bin"])
            .groupBy(id_col, "hour").agg(*[F.sum(f"f{i}").alias(f"f{i}") for i in range(len(labels))]))
    # A label that has not been seen yet has no prior, so its score is missing and it is never told.
    scores = F.filter(F.array(*[F.struct((F.col(f"f{i}") + F.col(f"p{i}")).alias("score"), F.lit(-i).alias("place"), F.lit(name).alias("name"))
                                for i, name in enumerate(labels)]), lambda s: s["score"].isNotNull())
    best = F.array_max("scores")
    share = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp((s["score"] - F.col("best.score")) / UNIT))
    told = (sums.join(priors, "hour", "left").withColumn("scores", scores).withColumn("best", best)
            .select(id_col, F.col("best.name").alias("predicted_label"), F.when(F.col("best").isNotNull(), 1 / share).alias("confidence")))
    return binned.select(id_col, "hour", "label").join(told, id_col, "left")
