"""Hard negatives for contrastive training, found with the threshold algorithm over sorted components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowforge.llm.storage import stored
from flowforge.session import ship_package

CANDIDATES = 8192  # rows searched in one task at a time
ANCHORS = 512  # anchors that search them there
EXACT = 1 << 53  # whole numbers below are exact in double precision
LONG = 1 << 63


def usable_vectors(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``id, label, vector`` with each component x as the whole number floor(scale * x).

    Rows without an id, a label or a vector, with an empty one, or with a missing or non-finite component, take no part. Of rows that share
    an id, the one with the smallest label and vector stands for all.
    """
    number = lambda x: x.cast("double")
    finite = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(number(x)) & (F.abs(number(x)) < float("inf")), F.lit(False)))
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * number(x)).cast("long"))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite)
            .groupBy(F.col(id_col).alias("id")).agg(F.min(F.struct(F.col(label_col).alias("label"), whole.alias("vector"))).alias("row"))
            .select("id", "row.*"))


class SortedLists:
    """Candidates with one list per dimension, sorted by that component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window ``(low, high)`` the places and scores of the ``k`` best allowed candidates with ``low <= score <= high``.

        Lists are read from the end where the anchor's component has the greater product, ever further, and every candidate
        met is scored in full. Those not met yet score at most the threshold, the anchor's product with the
        values last read. A window is settled once the threshold lies strictly below its k-th score, so that ties
        are still met, or below the window.
        """
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met, depth = np.zeros(n, bool), 0
        places, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        while depth < n:
            start, depth = depth, min(n, max(8, 2 * depth))
            if not len(up) and not len(down):
                depth = n  # a zero anchor scores all alike
            fresh = np.zeros(n, bool)
            if depth == n:
                fresh[:] = True
            fresh[self.order[n - depth:n - start, up]] = True
            fresh[self.order[start:depth, down]] = True
            new = np.flatnonzero(fresh & ~met & allowed)
            met |= fresh
            places, scores = np.concatenate([places, new]), np.concatenate([scores, self.vectors[new] @ anchor])
            threshold = self.values[n - depth, up] @ anchor[up] + self.values[depth - 1, down] @ anchor[down]
            if all(threshold < low or ((scores >= low) & (scores <= high) & (scores > threshold)).sum() >= k
                   for low, high in windows):
                break
        best = []
        for low, high in windows:
            fit = np.flatnonzero((scores >= low) & (scores <= high))
            fit = fit[np.lexsort((self.ids[places[fit]], -scores[fit]))[:k]]
            best.append((places[fit], scores[fit]))
        return best


def _matrix(rows: pa.Table, size: int) -> np.ndarray:
    return rows.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)


def _exact(*matrices: np.ndarray) -> list[np.ndarray]:
    """Matrices whose products are exact: as doubles if these hold every score, else as Python numbers."""
    largest = [max(abs(int(m.max())), abs(int(m.min()))) if m.size else 0 for m in matrices]
    small = largest[0] * largest[1] * matrices[0].shape[1] < EXACT
    return [m.astype(np.float64 if small else object) for m in matrices]


def _long(values: list) -> pa.Array:
    return pa.array([min(max(int(v), -LONG), LONG - 1) for v in values], pa.int64())


def _blocks(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int):
    """Both tables by block, so that every anchor meets every row in one task and no task holds more than a block of each."""
    parts, groups = -(-n_rows // CANDIDATES) or 1, -(-n_anchors // ANCHORS) or 1
    spread = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["part", "group", "size"]
    rows = rows.withColumn("size", F.size("vector")).withColumn("part", spread(parts, 1)).withColumn("group", every(groups))
    anchors = anchors.withColumn("size", F.size("vector")).withColumn("group", spread(groups, 2)).withColumn("part", every(parts))
    return rows.groupBy(*keys).cogroup(anchors.groupBy(*keys))


def _find_positives(k: int):
    def run(key: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "positive_id": [], "positive_score": []}
        if rows.num_rows and anchors.num_rows:
            size = key[2].as_py()
            vectors, queries = _exact(_matrix(rows, size), _matrix(anchors, size))
            lists = SortedLists(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors)
            for name, label, anchor in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), queries):
                allowed = (lists.labels == label) & (lists.ids != name)
                (places, scores), = lists.search(anchor, allowed, [(-np.inf, np.inf)], k)
                found["anchor_id"] += [name] * len(places)
                found["positive_id"] += lists.ids[places].tolist()
                found["positive_score"] += list(scores)
        return pa.table({c: _long(v) for c, v in found.items()})
    return run


def _find_negatives(k: int, low: int, high: int):
    def run(key: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
        if rows.num_rows and anchors.num_rows:
            size = key[2].as_py()
            vectors, queries = _exact(_matrix(rows, size), _matrix(anchors, size))
            lists = SortedLists(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors)
            for name, label, anchor, positives in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), queries,
                                                      anchors["positives"].to_pylist()):
                # Scores are whole: 100 n >= low p means n >= ceil(low p / 100).
                windows = [(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in positives]
                for p, (places, scores) in zip(positives, lists.search(anchor, lists.labels != label, windows, k)):
                    found["anchor_id"] += [name] * len(places)
                    found["positive_id"] += [p["positive_id"]] * len(places)
                    found["positive_score"] += [p["positive_score"]] * len(places)
                    found["negative_id"] += lists.ids[places].tolist()
                    found["negative_score"] += list(scores)
        return pa.table({c: _long(v) for c, v in found.items()})
    return run


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for rows ``id, label, vector``.

    Vectors hold whole numbers (see ``usable_vectors``) and a score is the inner product with the anchor; higher scores come first,
    ties by smaller id. The positives of an anchor are its first other rows of the same label. The hard negatives of a positive are the first
    rows of other labels that score between ``low`` and ``high`` percent of it: near enough to teach something, not nearer than the
    positive. Vectors of different lengths never meet. An anchor without positives or a positive without negatives gives no row.

    Anchors and rows meet in blocks of bounded size; each block returns its own best, and the best of
    these are the best of all. Ids are whole numbers, and scores beyond the range of a long count as its end.
    """
    ship_package(vectors.sparkSession)
    rows = stored(vectors, "negative-candidates")
    chosen = rows.where(anchors)
    n_rows, n_anchors = rows.count(), chosen.count()
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = (_blocks(rows, chosen, n_rows, n_anchors)
            .applyInArrow(_find_positives(positives), "anchor_id long, positive_id long, positive_score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives))
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = stored(chosen.join(near, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchor-positives")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    fields = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    return (_blocks(rows, asking, n_rows, n_anchors).applyInArrow(_find_negatives(negatives, low, high), fields)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
