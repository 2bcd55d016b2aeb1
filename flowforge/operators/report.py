"""The one-row run report of a feature job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforge.sources.sinks import KEEP_BLANKS

REPORT_SCHEMA = ("n_records bigint, n_features int, normalize_method string, n_attack bigint, "
                 "n_normal bigint, pct_attack double, label_distribution string")


def label_summary(flows: DataFrame, label_col: str = "label") -> DataFrame:
    """One row, one string: ``Label:count`` items joined by ``; `` by falling count, ties by label.

    Counts are a grouped aggregation; only the per-label rows are gathered.
    """
    per_label = (flows.groupBy(F.coalesce(F.col(label_col).cast("string"), F.lit("NA")).alias("_l"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    items = F.array_sort(F.collect_list(F.struct((-F.col("_n")).alias("k"), F.col("_l").alias("l"),
                                                 F.col("_n").alias("n"))))
    return per_label.agg(F.array_join(F.transform(items, lambda x: F.concat(x["l"], F.lit(":"),
                                                                          x["n"].cast("string"))),
                                      "; ").alias("label_distribution"))


def etl_report(flows: DataFrame, normalize_method: str) -> DataFrame:
    """Rows, columns, scaling method; attack counts if ``is_attack`` exists; label mix if ``label`` does."""
    has_attack = "is_attack" in flows.columns
    null_long = F.lit(None).cast("bigint")
    base = flows.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        (F.count_if(F.col("is_attack") == 1).cast("bigint") if has_attack else null_long).alias("n_attack"),
        (F.count_if(F.col("is_attack") == 0).cast("bigint") if has_attack else null_long).alias("n_normal"),
        (F.bround(F.avg("is_attack") * 100.0, 2) if has_attack else F.lit(None).cast("double")).alias("pct_attack"))
    if "label" in flows.columns:
        base = _attach(base, label_summary(flows))
    else:
        base = base.withColumn("label_distribution", F.lit(None).cast("string"))
    return base.select("n_records", F.lit(len(flows.columns)).cast("int").alias("n_features"),
                       F.lit(normalize_method).alias("normalize_method"), "n_attack", "n_normal",
                       "pct_attack", "label_distribution")


def _attach(one_row: DataFrame, other_row: DataFrame) -> DataFrame:
    """Put the columns of two one-row frames side by side (a join on a constant key)."""
    return (one_row.withColumn("_one", F.lit(1))
            .join(other_row.withColumn("_one", F.lit(1)), "_one", "left").drop("_one"))


def save_report(report: DataFrame, path: str) -> None:
    """Write the one-row report as a CSV file with a header."""
    report.coalesce(1).write.mode("overwrite").csv(path, header=True, **KEEP_BLANKS)
