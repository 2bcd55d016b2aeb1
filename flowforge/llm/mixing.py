"""Mix sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowforge.llm.storage import before, sorted_slices, stored

WORD = r"[^\x20\x09-\x0D]+"
OFFSETS = 32  # offsets tried per source


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a missing one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """``target`` for every row ``(source, source_size, weight)``.

    All sizes together are shared by weight. A source gets at most
    ``max_repeats`` times its size; what it can't take goes to the others by weight,
    until none is above. Only sums reach the driver.
    """
    cap = max_repeats * F.col("source_size")
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    share, full = (total or 0) / (weights or 1), 0
    while True:
        over = F.col("weight") * share >= cap
        n, taken, free = sources.agg(F.count(F.when(over, 1)), F.sum(F.when(over, cap)),
                                     F.sum(F.when(~over, F.col("weight")))).first()
        if n == full or not free:
            break
        share, full = (total - (taken or 0)) / free, n
    return sources.withColumn("target", F.least(F.col("weight") * share, cap).cast("double"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3.0, seed: int = 42,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        draw_col: str | None = None) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, taken, copies``.

    Sources in code-point order, a missing name last, have ``weights`` in turn.
    Every document of a source has the same expected copies, target through
    size. These are summed along the source, ordered by document size, from
    one random offset; a document is taken once per whole number that its part of the sum
    crosses. Of ``OFFSETS`` random offsets a source gets the one whose words come nearest its target, which matters where it has
    few documents. Ordering by size keeps the words taken within about a document of the target;
    a hash of the text and of ``draw_col``, the id if not given, orders equal sizes. Copies never exceed
    ``max_repeats`` rounded up. Documents without words take none; so does a source that
    holds only such. Rows that repeat count as rows of their own. The same rows and seed
    give the same mix.
    """
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size"),
                               F.xxhash64(F.lit(seed), F.col(draw_col or id_col).cast("string"), F.col(text_col)).alias("draw")), "sizes")
    totals = sorted_slices(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources", "source")
    place = Window.partitionBy("slice").orderBy(F.col("source").asc_nulls_last())
    start = F.coalesce(F.sum("n").over(before()), F.lit(0))
    # Range partitions hold a missing source first; it moves behind all others here.
    named = F.col("source").isNotNull()
    starts = totals.groupBy("slice").agg(F.count("source").alias("n")).select("slice", start.alias("start"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    n_named = totals.where(named).count()
    rank = F.when(named, F.col("start") + F.row_number().over(place) - 1).otherwise(F.lit(n_named))
    ranked = totals.join(F.broadcast(starts), "slice").withColumn("rank", rank).withColumn(
        "weight", F.element_at(cycle, (F.col("rank") % len(weights) + 1).cast("int")))
    targets = source_targets(stored(ranked.select("source", "source_size", "weight"), "weights"), max_repeats)

    ordered = sorted_slices(sized, "mix-order", "source", "size", "draw")
    counts = ordered.groupBy("slice", "source").agg(F.count("*").alias("n"))
    starts = counts.withColumn("start", F.coalesce(F.sum("n").over(before("source")), F.lit(0))).alias("s")
    plan = starts.join(targets.alias("t"), F.expr("s.source <=> t.source")).select(
        F.col("slice").alias("slice_no"), F.col("s.source").alias("name"), "start", "source_size", "target",
        F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0)).alias("rate"))
    plan = stored(plan, "mix-plan")
    place = F.row_number().over(Window.partitionBy("slice", "source").orderBy("size", "draw"))

    def placed(plan: DataFrame) -> DataFrame:
        return (ordered.withColumn("place", place).join(plan, F.expr("slice = slice_no AND source <=> name"))
                .withColumn("upto", F.col("start") + F.col("place")))

    def copies(offset: Column) -> Column:
        crossed = F.floor(F.col("rate") * F.col("upto") + offset) - F.floor(F.col("rate") * (F.col("upto") - 1) + offset)
        return crossed.cast("int")

    first = F.pmod(F.xxhash64(F.lit(seed), F.col("name")), F.lit(1 << 30)) / (1 << 30)
    offsets = [(first + k / OFFSETS) % 1 for k in range(OFFSETS)]
    sums = placed(plan).groupBy("name").agg(
        F.first("target").alias("goal"), *[F.sum(F.col("size") * copies(o)).alias(f"sum_{k}") for k, o in enumerate(offsets)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"sum_{k}") - F.col("goal")), o.alias("offset"))
                                    for k, o in enumerate(offsets)]))
    chosen = stored(sums.select(F.col("name").alias("of"), nearest["offset"].alias("offset")), "mix-offsets")
    placed = placed(plan.join(chosen, F.expr("name <=> of")))
    return placed.withColumn("copies", copies(F.col("offset"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
