"""Near-duplicate vectors by counting collisions in one-dimensional projections."""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, exp, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforge.llm.components import components
from flowforge.llm.storage import stored
from flowforge.session import ship_package


class CollisionPlan:
    """How far out projections are indexed, how wide windows are, and how many collisions a pair needs.

    A projection of unit vectors on a random direction is normally distributed. Only values
    above ``tail`` are kept, about ``kept`` per vector: out there a window holds few
    strangers, while the partners of a vector lie out there with it. ``collisions`` is
    the largest count that pairs at exactly ``similarity`` still reach with probability ``recall``.
    """

    def __init__(self, similarity: float, projections: int = 8192, kept: float = 24, recall: float = 0.9999):
        self.similarity, self.projections = similarity, projections
        above = lambda x: (1 - erf(x / sqrt(2))) / 2
        low, high = 0.0, 10.0
        while high - low > 1e-6:
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) * projections > kept else (low, middle)
        self.tail = low
        spread = sqrt(1 - similarity ** 2)
        self.window = 1.5 * sqrt(2 - 2 * similarity)
        values = np.arange(self.tail, self.tail + 8, 1e-3)
        both = sum(exp(-x * x / 2) / sqrt(2 * pi) * above((max(self.tail, x - self.window) - similarity * x) / spread)
                   for x in values) * 1e-3
        expected, missed, term, n = projections * both, 0.0, exp(-projections * both), 0
        while missed + term <= 1 - recall:
            missed, n = missed + term, n + 1
            term *= expected / n
        self.collisions = max(1, n)

    def directions(self, size: int, seed: int) -> np.ndarray:
        return np.random.default_rng(seed).standard_normal((size, self.projections), np.float32)


def unit(vector: np.ndarray | None, size: int | None = None) -> np.ndarray | None:
    """The vector in double precision at length 1; None if it is missing, zero, not finite or not of ``size``."""
    if vector is None or not len(vector) or size is not None and len(vector) != size:
        return None
    values = np.asarray(vector, np.float64)
    largest = np.abs(values).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    values = values / largest
    return values / np.sqrt(values @ values)


def _project(plan: CollisionPlan, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                units = [unit(v) for v in part.column(1).to_pylist()]
                for size in {len(u) for u in units if u is not None}:
                    rows = np.array([i for i, u in enumerate(units) if u is not None and len(u) == size])
                    if size not in known:
                        known[size] = plan.directions(size, seed)
                    values = np.stack([units[i] for i in rows]).astype(np.float32) @ known[size]
                    at, line = np.nonzero(values > plan.tail)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(rows[at])), pa.array(line.astype(np.int32)),
                         pa.array(values[at, line])], ["point", "line", "value"])
    return run


def _units(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one size at length 1, in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]


def _verify(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            sizes = np.asarray(pc.list_value_length(left))
            same = sizes == np.asarray(pc.list_value_length(right))
            near = np.zeros(batch.num_rows, bool)
            for size in np.unique(sizes[same]).tolist():
                at = np.flatnonzero(same & (sizes == size))
                a, b = (_units(side.take(pa.array(at)), size) for side in (left, right))
                near[at] = np.einsum("ij,ij->i", a, b) >= similarity
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(near))
    return run


def near_vectors(vectors: DataFrame, similarity: float = 0.93, plan: CollisionPlan | None = None, seed: int = 11,
                 id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Vectors of equal, present ``group_col`` link at a cosine of at least ``similarity``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest
    id reachable. Missing, zero and non-finite vectors link with nothing, nor do ones of
    different lengths. Equal vectors are compared once and share their links; repeated rows count as others.

    The outer values of each label and projection are sorted into ranges as wide as the window. Every vector looks for others in its own
    range and the two next to it, and pairs within the window around it count; a pair that collides
    as often as ``plan`` asks is then checked in double precision.
    """
    spark = vectors.sparkSession
    plan = plan or CollisionPlan(similarity)
    ship_package(spark)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(group_col).alias("label"),
                          F.col(vector_col).alias("vector"))
    numbers = F.transform("vector", lambda x: F.coalesce(x.cast("double"), F.lit(float("nan"))))
    usable = (F.col("label").isNotNull() & (F.size("vector") > 0)
              & ~F.exists(numbers, lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists(numbers, lambda x: x != 0))
    rows = stored(rows.withColumn("usable", F.coalesce(usable, F.lit(False))), "vectors")
    # Equal vectors of a label form one point, named by its smallest row id; ids may repeat or miss, points not.
    points = stored(rows.where("usable").groupBy("label", "vector")
                    .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                    .withColumn("point", F.monotonically_increasing_id()), "points")
    lines = stored(points.select("point", "vector").mapInArrow(_project(plan, seed), "point long, line int, value float")
                   .join(points.select("point", "label"), "point"), "projections")
    lines = lines.withColumn("range", F.floor(F.col("value") / plan.window))
    a = lines.withColumn("range", F.explode(F.array(*[F.col("range") + step for step in (-1, 0, 1)]))).alias("a")
    b = lines.alias("b")
    pairs = (a.join(b, F.expr("a.label = b.label AND a.line = b.line AND a.range = b.range AND a.point < b.point")
                    & (F.abs(F.col("a.value") - F.col("b.value")) <= plan.window))
             .groupBy(F.col("a.point").alias("a"), F.col("b.point").alias("b")).count()
             .where(F.col("count") >= plan.collisions).select("a", "b"))
    left = points.select(F.col("point").alias("a"), F.col("vector").alias("left"))
    right = points.select(F.col("point").alias("b"), F.col("vector").alias("right"))
    links = stored(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
                   .mapInArrow(_verify(similarity), "a long, b long"), "vector-links")

    copies = points.select(F.col("point").alias("other"), F.col("copies").alias("others"))
    ends = links.select(F.col("a").alias("point"), F.col("b").alias("other")).union(
        links.select(F.col("b").alias("point"), F.col("a").alias("other")))
    partners = ends.join(copies, "other").groupBy("point").agg(F.sum("others").alias("others"))
    placed = (points.join(partners, "point", "left").join(components(links), F.col("point") == F.col("node"), "left")
              .select("label", "vector", "first_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "point").alias("component")))
    placed = stored(placed, "vector-components")
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = stored(placed.join(smallest, "component").select("label", "vector", "n_links", "component_id"), "vector-classes")
    linked = rows.where("usable").join(found, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
