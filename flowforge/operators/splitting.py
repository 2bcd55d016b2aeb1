"""Exact-size, seeded, order-independent train/validation/test splits.

Rows are ordered by a seeded 64-bit hash of an id (then the id), which does
not depend on row order or partitioning. A global ``row_number`` would run in
one task, so instead the hashes are cut into ranges: counting ids per (stratum,
range) tells in which range a cut falls, and only that range is ranked. This
gives the last id of every split, and whole rows are then assigned by
comparing their own id with it; they are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowforge.session import cut_lineage

DEFAULT_SEED = 42
RANGE_BITS = 16
MAX_BROADCAST_STRATA = 100_000


def _last_keys(narrow: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Per stratum ``_s`` and cut i: ``_last_i`` with the key of the cut's last row, how many rows share it and how many of them to take."""
    ranged = narrow.withColumn("_r", F.shiftright("_k.h", 64 - RANGE_BITS))
    before = Window.partitionBy("_s").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    counts = (ranged.groupBy("_s", "_r").agg(F.count(F.lit(1)).alias("_cnt"))
              .withColumn("_n", F.sum("_cnt").over(Window.partitionBy("_s")))
              .withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0))))
    # Cut points in exact integer arithmetic: floor(n * p / q).
    ratios = [Fraction(str(f)) for f in fractions]
    cuts = F.array(*[F.struct(F.lit(i).alias("i"), F.expr(f"(_n * {r.numerator}) div {r.denominator}").alias("at"))
                     for i, r in enumerate(ratios)])
    hit = (counts.withColumn("_c", F.explode(cuts))
           .where((F.col("_before") < F.col("_c.at")) & (F.col("_c.at") <= F.col("_before") + F.col("_cnt")))
           .select("_s", "_r", F.col("_c.i").alias("_i"), (F.col("_c.at") - F.col("_before")).alias("_rank")))
    upto = F.sum("times").over(Window.partitionBy("_s", "_i").orderBy("_k"))
    ranked = (ranged.join(hit, ["_s", "_r"]).groupBy("_s", "_i", "_rank", "_k").agg(F.count(F.lit(1)).alias("times"))
              .withColumn("take", F.col("_rank") - upto + F.col("times"))
              .where(F.col("take").between(1, F.col("times"))))
    return ranked.groupBy("_s").agg(*[F.max(F.when(F.col("_i") == i, F.struct("_k", "times", "take"))).alias(f"_last_{i}")
                                      for i in range(len(ratios))])


def exact_split(df: DataFrame, id_cols: Sequence[str], fractions: Sequence[float],
                names: Sequence[str], strata: str | None = None, seed: int = DEFAULT_SEED,
                out: str = "split") -> DataFrame:
    """Add ``out``: per stratum with n rows, the first floor(c_i n) rows go to split i.

    ``fractions`` are cumulative cut points (e.g. ``[0.7, 0.85]``), ``names``
    has one more entry than ``fractions``. NULL strata form their own stratum.
    Rows that share an id at a cut are dealt to both sides, so sizes stay exact.
    """
    if len(names) != len(fractions) + 1:
        raise ValueError("names needs one entry more than fractions")
    key = F.struct(F.xxhash64(F.lit(seed), *id_cols).alias("h"), *id_cols)
    tagged = df.withColumn("_k", key).withColumn("_s", F.struct((F.col(strata) if strata else F.lit(0)).alias("s")))
    lasts = cut_lineage(_last_keys(tagged.select("_s", "_k"), fractions))
    columns = [F.col(f"_last_{i}") for i in range(len(fractions))]
    joined = tagged.join(F.broadcast(lasts) if lasts.count() <= MAX_BROADCAST_STRATA else lasts, "_s", "left")

    def assigned(rows: DataFrame, place: Column) -> DataFrame:
        split = F.lit(names[-1])
        for last, name in reversed(list(zip(columns, names))):
            inside = (F.col("_k") < last["_k"]) | ((F.col("_k") == last["_k"]) & (place <= last["take"]))
            split = F.when(inside, name).otherwise(split)
        return rows.withColumn(out, split).drop("_s", "_k", "_place", *[f"_last_{i}" for i in range(len(fractions))])

    shared = F.lit(False)
    for last in columns:
        shared = shared | F.coalesce(last["take"] < last["times"], F.lit(False))
    if lasts.where(shared).isEmpty():
        return assigned(joined, F.lit(1))
    at_cut = F.lit(False)
    for last in columns:
        at_cut = at_cut | F.coalesce((F.col("_k") == last["_k"]) & (last["take"] < last["times"]), F.lit(False))
    place = F.row_number().over(Window.partitionBy("_s", "_k").orderBy("_k"))
    return assigned(joined.where(~at_cut), F.lit(1)).unionByName(
        assigned(joined.where(at_cut).withColumn("_place", place), F.col("_place")))


def train_test_split(df: DataFrame, id_cols: Sequence[str], train: float = 0.8,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly floor(train * n) rows ``train``, the rest ``test``."""
    return exact_split(df, id_cols, [train], ["train", "test"], seed=seed)


def stratified_split(df: DataFrame, id_cols: Sequence[str], strata: str,
                     train: float = 0.70, val: float = 0.15, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per stratum: floor(0.70 n) ``train``, floor(0.85 n) - floor(0.70 n) ``val``, rest ``test``."""
    cut2 = float(Fraction(str(train)) + Fraction(str(val)))
    return exact_split(df, id_cols, [train, cut2], ["train", "val", "test"], strata=strata, seed=seed)
