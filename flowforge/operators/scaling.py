"""Min-max and z-score scalers: fit in one aggregation, apply as one projection.

A scaler is a small table with one row per column:
``column, method, min, max, mean, sd, all_na`` (unused parameters NULL). It
has one row per scaled column, so it is collected and applied as literal
expressions, which also makes it usable on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.operators.cleaning import nan_as_missing, numeric_columns

MINMAX = "min-max"
ZSCORE = "z-score"
METHODS = (MINMAX, ZSCORE)

SCALER_SCHEMA = "column string, method string, min double, max double, mean double, sd double, all_na boolean"

# Columns never scaled in a flow table: identifiers, label and times.
FLOW_EXCLUDE = ("session_id", "src_ip", "dst_ip", "proto_name", "port_class_src", "port_class_dst",
                "label", "is_attack", "source_file", "flow_start", "flow_end")


def scaled_columns(df: DataFrame, exclude: Iterable[str] = FLOW_EXCLUDE) -> list[str]:
    return numeric_columns(df, exclude)


def fit_scaler(df: DataFrame, cols: Sequence[str], method: str = MINMAX) -> DataFrame:
    """Fit ``method`` on ``cols`` over all rows of ``df``; one row per column.

    min-max: extremes of the non-missing values. z-score: mean and sample sd
    (0 with fewer than two values). A column without values gets ``all_na``.
    """
    if method not in METHODS:
        raise ValueError(f"unknown scaling method {method!r}; use one of {METHODS}")
    df = nan_as_missing(df)

    def measures(c: str) -> list[Column]:
        if method == MINMAX:
            return [F.min(c).cast("double").alias("lo"), F.max(c).cast("double").alias("hi")]
        return [F.avg(c).alias("mu"), F.stddev_samp(c).alias("sd")]

    stats = df.agg(*[F.struct(F.count(c).alias("n"), *measures(c)).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = stats.selectExpr(f"stack({len(cols)}, {stack}) as (column, s)")
    none = F.lit(None).cast("double")
    all_na = F.col("s.n") == 0
    if method == MINMAX:
        lo, hi, mu, sd = F.col("s.lo"), F.col("s.hi"), none, none
    else:
        lo, hi = none, none
        mu = F.col("s.mu")
        sd = F.when(~all_na, F.coalesce(F.col("s.sd"), F.lit(0.0)))
    return long.select("column", F.lit(method).alias("method"), lo.alias("min"), hi.alias("max"),
                       mu.alias("mean"), sd.alias("sd"), all_na.alias("all_na"))


def _number(v):
    """A saved parameter as a float, or None when it is missing or NaN."""
    return None if v is None or v != v else float(v)


def scale_expressions(df: DataFrame, scaler_rows: Iterable, cast_all: bool = True) -> dict:
    """Scaled column expressions for the scaler rows whose column exists and has values.

    min-max: (x - min) / (max - min); z-score: (x - mean) / sd. A zero range or
    zero (or missing) sd gives 0 on every row. No clipping; missing stays missing.
    Column names match exactly.
    """
    present = set(df.columns)
    out = {}
    for r in scaler_rows:
        name = r["column"]
        if name not in present or r["all_na"]:
            continue
        x = F.col(f"`{name}`").cast("double")
        if r["method"] == MINMAX:
            lo, hi = _number(r["min"]), _number(r["max"])
            if lo is None or hi is None:
                expr = F.lit(None).cast("double")  # a saved row without its range scales to missing
            else:
                expr = F.lit(0.0) if hi == lo else (x - F.lit(lo)) / F.lit(hi - lo)
        elif r["method"] == ZSCORE:
            mu, sd = _number(r["mean"]), _number(r["sd"])
            if not sd:
                expr = F.lit(0.0)
            else:
                expr = F.lit(None).cast("double") if mu is None else (x - F.lit(mu)) / F.lit(sd)
        else:
            raise ValueError(f"unknown scaling method {r['method']!r}")
        out[name] = expr
    return out


def apply_scaler(df: DataFrame, scaler: DataFrame | list) -> DataFrame:
    """Rewrite the scaled columns of ``df`` in place with a fitted or saved scaler."""
    rows = scaler.collect() if isinstance(scaler, DataFrame) else scaler
    return df.withColumns(scale_expressions(df, rows))


def scale(df: DataFrame, method: str = MINMAX, exclude: Iterable[str] = FLOW_EXCLUDE
          ) -> tuple[DataFrame, DataFrame]:
    """Fit on ``df`` and apply: returns the scaled rows and the scaler table."""
    cols = scaled_columns(df, exclude)
    scaler = fit_scaler(df, cols, method)
    rows = scaler.collect()
    spark = df.sparkSession
    return apply_scaler(df, rows), spark.createDataFrame(rows, SCALER_SCHEMA)


def save_scaler(scaler: DataFrame, path: str) -> None:
    """Store the scaler as a small Parquet table."""
    scaler.coalesce(1).write.mode("overwrite").parquet(path)


def load_scaler(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCALER_SCHEMA).parquet(path)


def range_violations(batch: DataFrame, scaler: DataFrame) -> DataFrame:
    """Per min-max scaler column present in ``batch``: values below/above the fitted range.

    One aggregation over the batch for all columns.
    """
    rows = [r for r in scaler.collect()
            if r["method"] == MINMAX and not r["all_na"] and r["column"] in set(batch.columns)]
    spark = batch.sparkSession
    if not rows:
        return spark.createDataFrame([], "column string, n_values bigint, below bigint, above bigint, "
                                         "n_missing bigint, batch_min double, batch_max double")
    batch = nan_as_missing(batch)
    aggs = []
    for r in rows:
        x = F.col(f"`{r['column']}`").cast("double")
        aggs.append(F.struct(F.count(x).alias("n_values"), F.count_if(x < F.lit(r["min"])).alias("below"),
                             F.count_if(x > F.lit(r["max"])).alias("above"),
                             F.count_if(x.isNull()).alias("n_missing"), F.min(x).alias("batch_min"),
                             F.max(x).alias("batch_max")).alias(r["column"]))
    stack = ", ".join(f"'{r['column']}', `{r['column']}`" for r in rows)
    return (batch.agg(*aggs).selectExpr(f"stack({len(rows)}, {stack}) as (column, s)")
            .select("column", *[F.col(f"s.{c}").cast("bigint").alias(c)
                                for c in ("n_values", "below", "above", "n_missing")],
                    F.col("s.batch_min").alias("batch_min"), F.col("s.batch_max").alias("batch_max")))
