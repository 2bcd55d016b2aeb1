"""Anomaly scores over flow features: isolation forest, k-means distance, PCA reconstruction error.

Features are numeric columns (typically min-max scaled), missing values as 0.
Model state is small and bounded by the model's size, never by the data:
k centres, d x r components, or 100 trees of at most 2^9 nodes. Fitting runs
as distributed aggregations (or one task per tree); scoring is a projection
or an Arrow-batched ``mapInPandas`` with the model broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowforge.session import cut_lineage, ship_package

EULER = 0.5772156649015329
SCORE_RANGES = 1024
# Rows at most this far from their centre are taken to lie on it.
SAME_ROW = 1e-9


def feature_frame(df: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    """``id_col`` plus the features as doubles, missing values as 0."""
    return df.select(id_col, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])


# ---------------------------------------------------------------- isolation forest

def average_path_length(n: float) -> float:
    """c(n): the average unsuccessful-search path length in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, depth_limit: int) -> list[tuple]:
    """One isolation tree as rows (node, feature, threshold, left, right, size, depth)."""
    nodes: list[tuple] = []
    stack = [(0, np.arange(len(x)), 0)]
    next_id = 1
    while stack:
        node, idx, depth = stack.pop()
        sub = x[idx]
        if depth >= depth_limit or len(idx) <= 1:
            nodes.append((node, -1, 0.0, -1, -1, len(idx), depth))
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        splittable = np.where(hi > lo)[0]
        if len(splittable) == 0:
            nodes.append((node, -1, 0.0, -1, -1, len(idx), depth))
            continue
        f = int(rng.choice(splittable))
        thr = float(rng.uniform(lo[f], hi[f]))
        left, right = next_id, next_id + 1
        next_id += 2
        nodes.append((node, f, thr, left, right, len(idx), depth))
        mask = sub[:, f] < thr
        stack.append((left, idx[mask], depth + 1))
        stack.append((right, idx[~mask], depth + 1))
    return nodes


def fit_isolation_forest(features: DataFrame, id_col: str, cols: Sequence[str], n_trees: int = 100,
                         sample_size: int = 256, depth_limit: int = 8, seed: int = 0) -> pd.DataFrame:
    """Grow ``n_trees`` trees, each on ``sample_size`` rows drawn by a seeded hash; one task per tree.

    Each tree draws its own rows: of all ids, about four times as many as it needs come
    below a hash limit, and the lowest are taken. Returns the forest (a bounded
    table of nodes) as pandas, ready to broadcast.
    """
    spark = features.sparkSession
    ship_package(spark)
    n = features.count()
    unit = lambda *cs: (F.pmod(F.xxhash64(F.lit(seed), *cs), F.lit(2 ** 40)) / F.lit(float(2 ** 40)))
    below = 4 * sample_size / max(n, 1)
    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda t: unit(t, F.col(id_col)) < below)
    lowest = Window.partitionBy("tree").orderBy("_u", id_col)
    ids = (features.select(id_col, F.explode(trees).alias("tree"))
           .withColumn("_u", unit(F.col("tree"), F.col(id_col)))
           .withColumn("_r", F.row_number().over(lowest)).where(F.col("_r") <= sample_size).drop("_u", "_r"))
    drawn = features.join(ids, id_col)
    names = list(cols)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        x = pdf.sort_values(id_col)[names].to_numpy(dtype=float)
        rows = _grow(x, rng, depth_limit)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "tree", tree)
        return out

    schema = ("tree int, node int, feature int, threshold double, left int, right int, size int, depth int")
    return drawn.groupBy("tree").applyInPandas(grow, schema).toPandas()


def isolation_scores(features: DataFrame, id_col: str, cols: Sequence[str], forest: pd.DataFrame,
                     sample_size: int = 256) -> DataFrame:
    """Score = 2^(-mean path length / c(sample_size)); higher is more isolated."""
    spark = features.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(forest)
    names = list(cols)
    c_n = average_path_length(sample_size)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f = bc.value
        tables = []
        for _, t in f.groupby("tree"):
            t = t.sort_values("node")
            size = int(t["node"].max()) + 1
            arr = {k: np.zeros(size, dtype=float if k == "threshold" else int) for k in
                   ("feature", "threshold", "left", "right", "size", "depth")}
            for k in arr:
                arr[k][t["node"].to_numpy()] = t[k].to_numpy()
            leaf_extra = np.array([average_path_length(s) for s in arr["size"]])
            tables.append((arr, leaf_extra))
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float)
            total = np.zeros(len(pdf))
            rows = np.arange(len(pdf))
            for arr, leaf_extra in tables:
                node = np.zeros(len(pdf), dtype=int)
                for _ in range(int(arr["depth"].max()) + 1):
                    feat = arr["feature"][node]
                    inner = feat >= 0
                    if not inner.any():
                        break
                    go_left = x[rows, np.where(inner, feat, 0)] < arr["threshold"][node]
                    node = np.where(inner, np.where(go_left, arr["left"][node], arr["right"][node]), node)
                total += arr["depth"][node] + leaf_extra[node]
            mean_path = total / len(tables)
            yield pd.DataFrame({id_col: pdf[id_col], "score": np.power(2.0, -mean_path / c_n)})

    return features.mapInPandas(score, f"{id_col} string, score double")


def _nth_highest(scored: DataFrame, score_col: str, n: int) -> tuple[float, int]:
    """The n-th highest score and how many rows lie above it.

    Each pass counts the rows in equal ranges of the scores that are left and goes on with the range that holds the n-th.
    """
    score = F.col(score_col)
    low, high = scored.agg(F.min(score), F.max(score)).first()
    above = 0
    while low < high:
        place = F.least(F.floor((score - low) / (high - low) * SCORE_RANGES), F.lit(SCORE_RANGES - 1))
        ranges = (scored.where(score.between(low, high)).groupBy(place.alias("place"))
                  .agg(F.count(F.lit(1)).alias("rows"), F.min(score).alias("low"), F.max(score).alias("high")).collect())
        for r in sorted(ranges, key=lambda r: -r["place"]):
            if above + r["rows"] >= n:
                low, high = r["low"], r["high"]
                break
            above += r["rows"]
    return low, above


def _nth_id(ids: DataFrame, id_col: str, n: int):
    """The n-th lowest id: ids are counted per range, and only the range that holds it is sorted."""
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(ids.repartitionByRange(parts, id_col).withColumn("_range", F.spark_partition_id()))
    for r in sorted(ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("rows")).collect()):
        if r["rows"] >= n:
            return ranged.where(F.col("_range") == r["_range"]).orderBy(id_col).offset(n - 1).first()[id_col]
        n -= r["rows"]


def flag_top_fraction(scored: DataFrame, id_col: str, score_col: str, fraction: float,
                      flagged: int = -1, normal: int = 1, out: str = "label") -> DataFrame:
    """Exactly floor(fraction * n) rows with the highest score (ties by id) get ``flagged``.

    Counting finds the score and the id of the last flagged row, and every row is
    compared with them, so no task ranks the rows of a flood with equal scores.
    """
    n = scored.count()
    k = int(math.floor(fraction * n))
    if k == 0:
        return scored.withColumn(out, F.lit(normal))
    cut, above = _nth_highest(scored, score_col, k)
    last = _nth_id(scored.where(F.col(score_col) == cut).select(id_col), id_col, k - above)
    top = (F.col(score_col) > cut) | ((F.col(score_col) == cut) & (F.col(id_col) <= F.lit(last)))
    return scored.withColumn(out, F.when(top, F.lit(flagged)).otherwise(F.lit(normal)))


# ---------------------------------------------------------------- k-means

def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre and its distance."""
    squares = ((x[:, None, :] - centres) ** 2).sum(axis=-1)
    own = squares.argmin(axis=1)
    return own, np.sqrt(squares[np.arange(len(x)), own])


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The last ``width`` columns of a batch."""
    return np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[-width:]])


def _cluster_sums(centres: np.ndarray, before: np.ndarray | None):
    """A task's sums per cluster, how many rows changed theirs since the centres ``before``, and the row farthest from any centre."""
    k, width = centres.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums, moved = np.zeros(k, int), np.zeros((k, width)), 0
        far, far_row = -1.0, np.zeros(width)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch, width)
            own, distance = _nearest(x, centres)
            moved += len(x) if before is None else int((own != _nearest(x, before)[0]).sum())
            members = np.eye(k)[own]
            rows += members.sum(axis=0).astype(int)
            sums += members.T @ x
            if distance.max() > far:
                far, far_row = float(distance.max()), x[distance.argmax()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(k), pa.int32()), pa.array(rows), pa.array([moved] * k, pa.int64()), pa.array([far] * k),
             pa.array([far_row.tolist()] * k), *[pa.array(column) for column in sums.T]],
            names=["cluster", "rows", "moved", "far", "far_row", *[f"s{i}" for i in range(width)]])
    return run


def kmeans_scores(features: DataFrame, id_col: str, cols: Sequence[str], k: int = 5, seed: int = 42) -> DataFrame:
    """Cluster with MLlib k-means (k-means||, seeded), then Lloyd rounds until no row changes its cluster.

    Returns ``id, cluster, score`` with score the Euclidean distance to the mean
    of the row's cluster. Centres (k x d) are the only state on the driver; they go to the tasks as data. A cluster
    that has become empty starts again from the row farthest from its centre, so fewer than ``k``
    clusters are left only if there are fewer different rows.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    ship_package(features.sparkSession)
    width = len(cols)
    data = features.select(id_col, *cols).persist()
    out_schema = f"`{id_col}` {features.schema[id_col].dataType.simpleString()}, cluster int, score double"
    if data.isEmpty():
        return features.sparkSession.createDataFrame([], out_schema)
    vec = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(data)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=100, tol=1e-9).fit(vec)
    centres, before = np.full((k, width), np.inf), None
    centres[:len(model.clusterCenters())] = model.clusterCenters()
    schema = "cluster int, rows bigint, moved bigint, far double, far_row array<double>, " + ", ".join(f"s{i} double" for i in range(width))
    while True:
        parts = data.select(*cols).mapInArrow(_cluster_sums(centres, before), schema)
        found = (parts.groupBy("cluster").agg(F.sum("rows").alias("rows"), F.sum("moved").alias("moved"),
                                              F.max(F.struct("far", "far_row")).alias("far"), *[F.sum(f"s{i}") for i in range(width)])
                 .orderBy("cluster").collect())
        means = np.array([np.array(r[4:]) / r["rows"] if r["rows"] else np.full(width, np.inf) for r in found])
        empty = [r["cluster"] for r in found if not r["rows"]]
        far = found[0]["far"]
        if empty and far["far"] > SAME_ROW:
            means[empty[0]] = far["far_row"]
        # Sums over many rows differ in their last digits from run to run, so rows between two centres may never come to rest.
        elif found[0]["moved"] == 0 or np.allclose(means, centres, rtol=1e-9, atol=1e-9):
            break
        centres, before = means, centres

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, width)
            own, _ = _nearest(x, centres)
            distance = np.sqrt(((x - means[own]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.int32()), pa.array(distance)], names=[id_col, "cluster", "score"])

    scored = cut_lineage(data.mapInArrow(score, out_schema))
    data.unpersist()
    return scored


# ---------------------------------------------------------------- PCA

def pca_scores(features: DataFrame, id_col: str, cols: Sequence[str], n_components: int = 3) -> DataFrame:
    """Squared distance between each centred row and its projection on the top principal components.

    MLlib's PCA fits the components from the distributed covariance (a tree
    aggregation of the d x d Gramian); the column means are one aggregation.
    Scoring is a projection with the d x r components as literals.
    """
    from pyspark.ml.feature import PCA, VectorAssembler

    vec = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(features)
    top = PCA(k=n_components, inputCol="_v", outputCol="_p").fit(vec).pc.toArray()
    means = features.agg(*[F.avg(c).alias(c) for c in cols]).first()
    centred = [F.col(c) - F.lit(float(means[c])) for c in cols]
    total = sum((x * x for x in centred), F.lit(0.0))
    proj = [sum((x * F.lit(float(top[j, r])) for j, x in enumerate(centred)), F.lit(0.0))
            for r in range(top.shape[1])]
    explained = sum((p * p for p in proj), F.lit(0.0))
    return features.select(id_col, F.greatest(total - explained, F.lit(0.0)).alias("score"))
