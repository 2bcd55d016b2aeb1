"""Exact medians, constant columns, scalers and exact-size splits."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowforge.operators import cleaning, scaling, splitting


def test_exact_medians_match_numpy(spark):
    rng = np.random.default_rng(7)
    n = 5001
    a = rng.normal(size=n)
    b = rng.integers(0, 50, size=n).astype(float)
    b[rng.random(n) < 0.3] = np.nan
    pdf = pd.DataFrame({"a": a, "b": b, "c": [None] * n})
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double, c double")
    got = {r["column"]: r["median"] for r in cleaning.exact_medians(df, ["a", "b", "c"]).collect()}
    assert got["a"] == pytest.approx(np.median(a))
    assert got["b"] == pytest.approx(np.nanmedian(b))
    assert "c" not in got


def test_even_count_median_and_truncation(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (None, None), (2, 4.0)], "i int, d double")
    rows = {r["column"]: r for r in cleaning.median_fill_values(df).collect()}
    assert rows["i"]["median"] == 2.0 and rows["i"]["n_filled"] == 1
    assert rows["d"]["median"] == 2.0 and rows["d"]["fill_value"] == 2.0
    df2 = spark.createDataFrame([(1,), (2,)], "i int")
    r = cleaning.median_fill_values(df2).first()
    assert r["median"] == 1.5 and r["fill_value"] == 1.0


def test_constant_columns(spark):
    df = spark.createDataFrame([(1, 5.0, None), (1, 6.0, None), (None, 7.0, None)], "k int, v double, z double")
    got = {r["column"]: r["is_constant"] for r in cleaning.constant_columns(df).collect()}
    assert got == {"k": True, "v": False, "z": False}
    one = spark.createDataFrame([(1, 5.0)], "k int, v double")
    assert not any(r["is_constant"] for r in cleaning.constant_columns(one).collect())


def test_minmax_zero_range_and_no_clipping(spark):
    train = spark.createDataFrame([(1.0, 3.0), (3.0, 3.0)], "x double, y double")
    scaler = scaling.fit_scaler(train, ["x", "y"], scaling.MINMAX).collect()
    new = spark.createDataFrame([(5.0, None), (None, 1.0)], "x double, y double")
    got = [tuple(r) for r in scaling.apply_scaler(new, scaler).collect()]
    assert got == [(2.0, 0.0), (None, 0.0)]


def test_unknown_method_rejected(spark):
    with pytest.raises(ValueError):
        scaling.fit_scaler(spark.range(3), ["id"], "robust")


def test_saved_scaler_round_trip(spark, scratch):
    df = spark.createDataFrame([(1.0, None), (4.0, None)], "x double, y double")
    scaler = scaling.fit_scaler(df, ["x", "y"], scaling.ZSCORE)
    scaling.save_scaler(scaler, f"{scratch}/scaler")
    back = scaling.load_scaler(spark, f"{scratch}/scaler")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, scaler.collect()), key=str)
    y = [r for r in back.collect() if r["column"] == "y"][0]
    assert y["all_na"] and y["mean"] is None


def test_scaler_inference_matches_pandas(spark, sf001):
    from flowforge.plans.flow_batch import scaler_inference
    got = scaler_inference(spark, sf001).toPandas().set_index("session_id").sort_index()
    batch = pd.read_parquet(f"{sf001}/flow_batch.parquet").set_index("session_id").sort_index()
    params = pd.read_parquet(f"{sf001}/scaler_params.parquet")
    for _, p in params.iterrows():
        if p["column"] not in batch.columns or p["all_na"]:
            assert p["column"] not in got.columns
            continue
        x = batch[p["column"]].astype(float)
        want = 0.0 * x.fillna(0) if p["max"] == p["min"] else (x - p["min"]) / (p["max"] - p["min"])
        np.testing.assert_allclose(got[p["column"]].to_numpy(float), want.to_numpy(float), rtol=1e-9, equal_nan=True)


@pytest.mark.parametrize("n", [0, 1, 7, 1000])
def test_split_sizes_exact(spark, n):
    df = spark.range(n).withColumn("id", F.col("id").cast("string"))
    out = splitting.train_test_split(df, ["id"]).toPandas()
    assert len(out) == n and out["id"].is_unique
    assert (out["split"] == "train").sum() == math.floor(0.8 * n)


def test_split_ignores_partitioning(spark):
    df = spark.range(500).withColumn("id", F.col("id").cast("string"))
    a = splitting.train_test_split(df.repartition(1), ["id"])
    b = splitting.train_test_split(df.repartition(17), ["id"])
    assert a.exceptAll(b).count() == 0


def test_stratified_split_per_label(spark):
    rows = [(str(i), "big") for i in range(203)] + [("x", "one")] + [(f"n{i}", None) for i in range(10)]
    df = spark.createDataFrame(rows, "id string, label string")
    out = splitting.stratified_split(df, ["id"], "label").toPandas()
    assert len(out) == len(rows)
    big = out[out.label == "big"].split.value_counts()
    assert (big.get("train", 0), big.get("val", 0), big.get("test", 0)) == (142, 172 - 142, 203 - 172)
    assert out[out.label == "one"].split.tolist() == ["test"]
    nulls = out[out.label.isna()].split.value_counts()
    assert (nulls.get("train", 0), nulls.get("val", 0)) == (7, 1)


def test_saved_rows_without_range_scale_to_missing(spark):
    rows = [{"column": "x", "method": "min-max", "min": None, "max": 9.0, "mean": None, "sd": None, "all_na": False},
            {"column": "y", "method": "min-max", "min": 1.0, "max": 3.0, "mean": None, "sd": None, "all_na": False},
            {"column": "z", "method": "min-max", "min": None, "max": None, "mean": None, "sd": None, "all_na": True}]
    df = spark.createDataFrame([(1.0, 2.0, 5.0)], "x double, y double, z double")
    got = scaling.apply_scaler(df, rows).first()
    assert (got.x, got.y, got.z) == (None, 0.5, 5.0)


def test_repeated_ids_keep_split_sizes_exact(spark):
    rows = [(i % 4, "a" if i % 3 else None, i) for i in range(101)]
    df = spark.createDataFrame(rows, "id int, label string, n int")
    out = splitting.stratified_split(df, ["id"], "label").toPandas()
    assert sorted(out["n"]) == list(range(101))
    for size, part in ((67, out[out.label == "a"]), (34, out[out.label.isna()])):
        sizes = part.split.value_counts()
        assert (sizes["train"], sizes["val"]) == (size * 70 // 100, size * 85 // 100 - size * 70 // 100)


@pytest.mark.parametrize("size", [1, 2, 7, 1000, 30001])
def test_median_search_over_many_values(spark, monkeypatch, size):
    """A coarse sketch makes the search take several steps; ties, gaps, signs and great values stay exact."""
    monkeypatch.setattr(cleaning, "SKETCH_ACCURACY", 20)
    rng = np.random.default_rng(size)
    columns = {"wide value": rng.normal(size=size) * 1e12, "ties": rng.integers(-3, 3, size).astype(float),
               "whole": np.arange(size) * 3.0, "gaps": np.where(rng.random(size) < 0.4, np.nan, rng.exponential(size=size)),
               "one": np.full(size, -7.5)}
    df = spark.createDataFrame(pd.DataFrame(columns))
    got = {r["column"]: (r["median"], r["n"]) for r in cleaning.exact_medians(df, list(columns)).collect()}
    for name, values in columns.items():
        present = values[~np.isnan(values)]
        assert got.get(name) == ((np.median(present), len(present)) if len(present) else None)
