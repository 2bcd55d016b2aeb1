"""Feature selection for a detector: how well each feature alone tells two classes apart, and which ones repeat a better one."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowforge.operators.cleaning import nan_as_missing
from flowforge.session import cut_lineage

MAX_CORRELATION = 0.95
SEPARATION_DIGITS = 9
_MOMENTS = ("n", "x", "y", "xx", "yy", "xy")
_BOUNDS = ("x_low", "x_high", "y_low", "y_high")


def separation(df: DataFrame, cols: Sequence[str], flag: str) -> dict[str, float]:
    """Per column the area under the ROC curve: the share of (flag 1, flag 0) pairs where the flagged row's value is greater.

    Equal values count half, missing ones not at all; 0.5 without pairs. Rows are counted per distinct value before
    anything is shuffled, and the values are sorted in ranges over all tasks; each range needs only the number of
    unflagged rows in the ranges below it.
    """
    long = df.select(F.col(flag).alias("flag"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("feature"), F.col(f"`{c}`").cast("double").alias("value")) for i, c in enumerate(cols)])).alias("f"))
    values = (long.where("f.value is not null").groupBy("f.feature", "f.value")
              .agg(F.count_if(F.col("flag") == 1).alias("hits"), F.count_if(F.col("flag") == 0).alias("others")))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(values.repartitionByRange(parts, "feature", "value").withColumn("part", F.spark_partition_id()))
    upto = Window.partitionBy("feature", "part").orderBy("value")
    # Twice the unflagged rows below a value, so that halves stay whole numbers.
    below = (2 * F.sum("others").over(upto) - F.col("others")).cast("decimal(19,0)")
    ranges = (ranged.withColumn("wins", F.col("hits").cast("decimal(18,0)") * below).groupBy("feature", "part")
              .agg(F.sum("wins").alias("wins"), F.sum("hits").alias("hits"), F.sum("others").alias("others")).collect())
    wins, hits, others = ([0] * len(cols) for _ in range(3))
    for r in sorted(ranges, key=lambda r: (r["feature"], r["part"])):
        i = r["feature"]
        wins[i] += int(r["wins"]) + 2 * others[i] * r["hits"]
        hits[i] += r["hits"]
        others[i] += r["others"]
    return {c: wins[i] / (2 * hits[i] * others[i]) if hits[i] and others[i] else 0.5 for i, c in enumerate(cols)}


def _pair_sums(width: int):
    """Sums of each pair of columns over the rows where both have values; one row per pair and task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {name: np.zeros((width, width)) for name in _MOMENTS}
        low, high = np.full((width, width), np.inf), np.full((width, width), -np.inf)
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            here = ~np.isnan(x)
            x, ones = np.where(here, x, 0.0), here.astype(float)
            sums["n"] += ones.T @ ones
            sums["x"] += x.T @ ones
            sums["xx"] += (x * x).T @ ones
            sums["xy"] += x.T @ x
            for j in range(width):
                both = here & here[:, [j]]
                low[:, j] = np.minimum(low[:, j], np.where(both, x, np.inf).min(axis=0, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
        sums["y"], sums["yy"] = sums["x"].T, sums["xx"].T
        i, j = np.triu_indices(width, 1)
        bounds = (low, high, low.T, high.T)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i), pa.array(j), *[pa.array(sums[name][i, j]) for name in _MOMENTS], *[pa.array(b[i, j]) for b in bounds]],
            names=["i", "j", *_MOMENTS, *_BOUNDS])
    return run


def correlations(df: DataFrame, cols: Sequence[str]) -> dict[frozenset[str], float]:
    """Pearson correlation of every two columns over the rows where both have values; 0 where it is undefined.

    One pass: each task adds up its rows as matrix products and hands on one row per pair.
    """
    spread = df.agg(*[F.struct(F.avg(f"`{c}`").alias("mean"), F.stddev_samp(f"`{c}`").alias("sd")).alias(f"c{i}")
                      for i, c in enumerate(cols)]).first()
    # Standardised values keep the sums of squares exact enough.
    standard = df.select(*[((F.col(f"`{c}`").cast("double") - F.lit(s["mean"] or 0.0)) / F.lit(s["sd"] or 1.0)).alias(f"c{i}")
                           for i, (c, s) in enumerate(zip(cols, spread))])
    schema = "i bigint, j bigint, " + ", ".join(f"{c} double" for c in _MOMENTS + _BOUNDS)
    pairs = (standard.mapInArrow(_pair_sums(len(cols)), schema).groupBy("i", "j")
             .agg(*[F.sum(c).alias(c) for c in _MOMENTS], *[(F.min if c.endswith("low") else F.max)(c).alias(c) for c in _BOUNDS]))
    found = {}
    for p in pairs.collect():
        varies = p["n"] > 1 and p["x_low"] < p["x_high"] and p["y_low"] < p["y_high"]
        square = (p["n"] * p["xx"] - p["x"] ** 2) * (p["n"] * p["yy"] - p["y"] ** 2) if varies else 0.0
        found[frozenset((cols[p["i"]], cols[p["j"]]))] = (p["n"] * p["xy"] - p["x"] * p["y"]) / square ** 0.5 if square > 0 else 0.0
    return found


def select_features(df: DataFrame, cols: Sequence[str], flag: str, limit: float = MAX_CORRELATION) -> DataFrame:
    """Per column: ``feature, auc, rank, kept, redundant_with``.

    The best ranked column is the one that separates the classes best, in either direction. Going down the ranks, a
    column is kept unless its correlation with one already kept reaches ``limit``; ``redundant_with`` names the best such.
    """
    df = nan_as_missing(df.select(flag, *cols))
    auc, related = separation(df, cols, flag), correlations(df, cols)
    kept, rows = [], []
    for rank, c in enumerate(sorted(cols, key=lambda c: (-round(abs(2 * auc[c] - 1), SEPARATION_DIGITS), c)), 1):
        better = next((k for k in kept if abs(related.get(frozenset((c, k)), 0.0)) >= limit), None)
        rows.append((c, auc[c], rank, better is None, better))
        if better is None:
            kept.append(c)
    return df.sparkSession.createDataFrame(rows, "feature string, auc double, rank int, kept boolean, redundant_with string")
