"""Attack classification: random forests, each judged on flows it was not trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforge.functions.parse import nan_to_null
from flowforge.operators.splitting import exact_split
from flowforge.session import cut_lineage

FOLDS = 3
TREES = 20
DEPTH = 8
MISSING = -1.0
# A second class for tables with one label; no flow has it, so it is never predicted.
NO_LABEL = "\0"


def _features(flows: DataFrame, cols: Sequence[str]) -> list:
    return [F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(MISSING)).alias(f"f_{c}") for c in cols]


def fit(flows: DataFrame, id_col: str, label_col: str, cols: Sequence[str], seed: int = 42) -> PipelineModel | None:
    """A forest over the ``f_`` columns of ``flows``; None without labelled rows.

    Rows are dealt and sorted by id, so that a rerun draws the same samples.
    """
    labelled = flows.where(F.col(label_col).isNotNull())
    labels = sorted(r[0] for r in labelled.select(label_col).distinct().collect())
    if not labels:
        return None
    parts = int(flows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = labelled.repartition(parts, id_col).sortWithinPartitions(id_col)
    indexer = StringIndexerModel.from_labels([*labels, NO_LABEL], label_col, "label_index", "keep")
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in cols], outputCol="features")
    forest = RandomForestClassifier(labelCol="label_index", featuresCol="features", numTrees=TREES,
                                    maxDepth=DEPTH, seed=seed)
    return PipelineModel([indexer, assembler, forest.fit(assembler.transform(indexer.transform(rows)))])


def predict(model: PipelineModel, flows: DataFrame) -> DataFrame:
    """Adds ``predicted_label`` and ``confidence``, the probability the model gives it."""
    names = F.array(*[F.lit(name) for name in model.stages[0].labels])
    scored = PipelineModel(model.stages[1:]).transform(flows)
    return (scored.withColumn("predicted_label", names[F.col("prediction").cast("int")])
            .withColumn("confidence", F.array_max(vector_to_array("probability"))))


def cross_predict(flows: DataFrame, id_col: str, label_col: str, cols: Sequence[str],
                  seed: int = 42) -> tuple[DataFrame, PipelineModel | None]:
    """``(predictions, model)``: every flow's label as told by a forest trained on the other folds, and a forest of all flows.

    Flows are dealt into folds by a seeded hash of their id. A flow without
    labelled others has no prediction.
    """
    names = [str(i) for i in range(FOLDS)]
    dealt = exact_split(flows.select(id_col, label_col, *_features(flows, cols)), [id_col],
                        [f"{i}/{FOLDS}" for i in range(1, FOLDS)], names, seed=seed, out="fold")
    dealt = cut_lineage(dealt)
    result = None
    for name in names:
        own = dealt.where(F.col("fold") == name)
        model = fit(dealt.where(F.col("fold") != name), id_col, label_col, cols, seed)
        if model is None:
            told = own.withColumns({"predicted_label": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
        else:
            told = predict(model, own)
        told = told.select(id_col, label_col, "predicted_label", "confidence")
        result = told if result is None else result.unionByName(told)
    return result, fit(dealt, id_col, label_col, cols, seed)


def quality(predictions: DataFrame, label_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Per label (and ``by``): flows, times predicted, precision and recall (missing where undefined)."""
    sides = F.explode(F.array(F.struct(F.col(label_col).alias("name"), F.lit(1).alias("is"), F.lit(0).alias("told")),
                              F.struct(F.col("predicted_label").alias("name"), F.lit(0).alias("is"), F.lit(1).alias("told"))))
    right = F.col(label_col) == F.col("predicted_label")
    return (predictions.select(*by, right.cast("int").alias("right"), sides.alias("s")).where("s.name is not null")
            .groupBy(*by, F.col("s.name").alias("label"))
            .agg(F.sum("s.is").alias("flows"), F.sum("s.told").alias("predicted"),
                 F.sum(F.col("right") * F.col("s.is")).alias("right"))
            .select(*by, "label", "flows", "predicted", F.try_divide("right", "predicted").alias("precision"),
                    F.try_divide("right", "flows").alias("recall")))
