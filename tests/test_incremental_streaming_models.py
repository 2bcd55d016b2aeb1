"""Restart safety of incremental loads, streams equal to batch results, and model laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowforge import session as ff_session
from flowforge.operators import anomaly
from flowforge.plans import captures as capture_jobs, incremental_import
from flowforge.sources import incremental


def test_flow_import_survives_a_stop(spark, sf0001, scratch, monkeypatch):
    records = spark.read.parquet(f"{sf0001}/flow_records.parquet")
    store = f"{scratch}/store"

    def stop(*_):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(incremental, "create_marker", stop)
    with pytest.raises(RuntimeError):
        incremental_import.import_new_files(spark, records, store)
    monkeypatch.undo()
    first = incremental_import.import_new_files(spark, records, store).collect()
    again = incremental_import.import_new_files(spark, records, store).collect()
    want = records.groupBy("csv_file").count().collect()
    assert sorted((r.csv_file, r.rows_stored) for r in first) == sorted(tuple(r) for r in want)
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    stored = incremental.committed(spark, store, "rows")
    assert stored.count() == records.count()


def test_loads_with_different_columns_are_read_together(spark, scratch):
    store = f"{scratch}/store"
    first = spark.createDataFrame([(1, "a.csv", "Normal")], "pkSeqID long, csv_file string, category string")
    second = spark.createDataFrame([(2, "b.csv", "DoS", "x")], "pkSeqID long, csv_file string, category string, smac string")
    incremental_import.import_new_files(spark, first, store)
    incremental_import.import_new_files(spark, second, store)
    rows = incremental.committed(spark, store, "rows").orderBy("session_id").select("session_id", "smac", "is_attack")
    assert [tuple(r) for r in rows.collect()] == [(1, None, 0), (2, "x", 1)]


def test_capture_ingest_adds_new_files_once(spark, sf0001, scratch):
    from flowforge.sources import captures
    listing = captures.capture_listing(spark.read.parquet(f"{sf0001}/capture_files.parquet"))
    paths = sorted(r.path for r in listing.select("path").collect())
    store = f"{scratch}/captures"
    capture_jobs.ingest_captures(spark, listing.where(F.col("path") == paths[0]), store)
    out = capture_jobs.ingest_captures(spark, listing, store).collect()
    capture_jobs.ingest_captures(spark, listing, store)
    stored = incremental.committed(spark, store, "rows")
    assert stored.count() == sum(r.n_packets for r in out)
    assert stored.where("tcp_analysis_ack_rtt >= 0").count() > 0
    assert stored.groupBy("path", "pkt_seq").count().where("count > 1").count() == 0


def test_streams_equal_batch(spark, sf0001):
    from flowforge.operators import analytics
    from flowforge.streaming import jobs
    conns = spark.read.parquet(f"{sf0001}/conn_log.parquet")
    records = spark.read.parquet(f"{sf0001}/flow_records.parquet")
    got = jobs.stream_port_scan_alerts(spark, sf0001)
    want = analytics.port_scan_hosts(conns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    got = jobs.stream_ddos_alerts(spark, sf0001)
    want = analytics.ddos_targets(records)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_sessions_equal_batch(spark, sf0001):
    from flowforge.operators import flows
    from flowforge.plans.packets import typed_packets
    from flowforge.streaming import jobs
    got = jobs.stream_packet_sessions(spark, sf0001)
    s = flows.packet_sessions(typed_packets(spark, sf0001).where("ts_us is not null"))
    want = (s.groupBy("flow_id", "session_no")
            .agg(F.min("ts_us").alias("session_start"), F.max("ts_us").alias("session_end"),
                 F.count(F.lit(1)).alias("pkt_count"), F.coalesce(F.sum("frame_len"), F.lit(0)).alias("byte_count"))
            .drop("session_no"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(2, 0.3, (150, 2)), rng.normal(-2, 0.3, (150, 2)), [[9.0, -9.0]]])
    rows = [(f"r{i:04d}", float(x), float(y)) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "id string, x double, y double")


def test_isolation_forest_laws(spark, blobs):
    forest = anomaly.fit_isolation_forest(blobs, "id", ["x", "y"], n_trees=50)
    scored = anomaly.isolation_scores(blobs, "id", ["x", "y"], forest)
    out = anomaly.flag_top_fraction(scored, "id", "score", 0.1).toPandas()
    n = len(out)
    assert (out.label == -1).sum() == math.floor(0.1 * n)
    assert out[out.label == -1].score.min() >= out[out.label == 1].score.max()
    assert out.set_index("id").loc["r0300", "label"] == -1
    assert ((out.score > 0) & (out.score < 1)).all()
    forest2 = anomaly.fit_isolation_forest(blobs, "id", ["x", "y"], n_trees=50)
    assert forest.equals(forest2)


@pytest.mark.parametrize("fraction", [0.0005, 0.1, 0.5, 0.9, 1.0])
def test_top_fraction_of_a_flood_is_not_ranked_in_one_task(spark, fraction):
    """Made-up scores; most rows are equal, as in a flood of identical flows."""
    rng = np.random.default_rng(8)
    rows = [(f"r{i}", 0.6 if i % 5 else float(rng.random())) for i in range(4000)]
    out = anomaly.flag_top_fraction(spark.createDataFrame(rows, "id string, score double"), "id", "score", fraction)
    want = {i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))[:math.floor(fraction * len(rows))]}
    assert {r.id for r in out.where("label = -1").collect()} == want and out.count() == len(rows)
    assert "Window" not in out._jdf.queryExecution().toString()


def test_kmeans_nearest_mean_law(spark, blobs):
    out = anomaly.kmeans_scores(blobs, "id", ["x", "y"], k=3).toPandas().merge(blobs.toPandas(), on="id")
    means = out.groupby("cluster")[["x", "y"]].mean()
    pts = out[["x", "y"]].to_numpy()
    d = np.sqrt(((pts[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(-1))
    own = d[np.arange(len(out)), [list(means.index).index(c) for c in out.cluster]]
    assert np.all(own <= d.min(axis=1) + 1e-6)
    np.testing.assert_allclose(own, out.score.to_numpy(), atol=1e-9)


def test_kmeans_fills_every_cluster(spark):
    # Nearly all rows are equal, so most first centres are too.
    rows = [(i, 0.0, 0.0) for i in range(500)] + [(500, 1.0, 0.0), (501, 0.0, 1.0), (502, 1.0, 1.0), (503, 0.5, 0.0)]
    df = spark.createDataFrame(rows, "id int, x double, y double")
    out = anomaly.kmeans_scores(df, "id", ["x", "y"], k=5).toPandas()
    assert len(out) == 504 and out["cluster"].nunique() == 5 and out["score"].max() < 1e-9
    few = anomaly.kmeans_scores(df.where("id < 501"), "id", ["x", "y"], k=5).toPandas()
    assert len(few) == 501 and few["cluster"].nunique() == 2 and few["score"].max() < 1e-9
    assert anomaly.kmeans_scores(df.limit(0), "id", ["x", "y"]).count() == 0


def test_pca_matches_numpy(spark, blobs):
    out = anomaly.pca_scores(blobs.withColumn("z", F.col("x") * 0.5 + F.col("y")), "id", ["x", "y", "z"],
                             n_components=1).toPandas().sort_values("id")
    x = blobs.withColumn("z", F.col("x") * 0.5 + F.col("y")).toPandas().sort_values("id")[["x", "y", "z"]].to_numpy()
    xc = x - x.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(xc.T))
    v = vecs[:, [-1]]
    want = ((xc - xc @ v @ v.T) ** 2).sum(1)
    np.testing.assert_allclose(out.score.to_numpy(), want, rtol=1e-6, atol=1e-9)


def test_shared_dir_comes_from_the_session(spark):
    assert ff_session.shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_enhanced_pipeline_fits_on_train_only(spark, sf0001):
    from flowforge.plans.connections import enhanced_pipeline
    out = enhanced_pipeline(spark, sf0001).toPandas()
    n = len(out)
    assert (out.split == "train").sum() == math.floor(0.8 * n)
    train = out[out.split == "train"]
    for c in ("bytes_fwd", "bytes_ratio", "conn_count", "iat"):
        assert abs(train[c].mean()) < 1e-6


def test_closed_sessions_are_appended_once(spark, scratch):
    from flowforge.streaming.jobs import append_closed
    schema = "flow_id string, session_start bigint, session_end bigint, pkt_count bigint, byte_count bigint"
    minute, path = 60_000_000, f"{scratch}/closed"
    old, open_one = ("a", 0, minute, 3, 30), ("b", 8 * minute, 9 * minute, 1, 10)
    append_closed(spark.createDataFrame([], schema), path)
    for _ in range(2):
        append_closed(spark.createDataFrame([old, open_one], schema), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [old]
    late = ("a", 0, 2 * minute, 4, 40)
    append_closed(spark.createDataFrame([late, open_one, ("c", 20 * minute, 20 * minute, 1, 1)], schema), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [old, late, open_one]


def test_saved_connection_scaler_gives_the_same_values(spark, scratch):
    from flowforge.operators import scaling
    from flowforge.plans import connections
    rows = [(i, 100 + i % 7, i * i, i % 3, None if i % 5 else i, 4) for i in range(100)]
    cols = connections.COUNT_COLUMNS
    spark.createDataFrame(rows, "conn_id long, " + ", ".join(f"{c} long" for c in cols)).write.parquet(f"{scratch}/conn_log.parquet")
    got = connections.train_fitted_zscore(spark, scratch).toPandas().sort_values("conn_id")
    assert (got["split"] == "train").sum() == 80
    plain = spark.read.parquet(f"{scratch}/conn_log.parquet").fillna(0).toPandas().sort_values("conn_id")
    train = plain[(got["split"] == "train").to_numpy()]
    for c in cols:
        want = (plain[c] - train[c].mean()) / (train[c].std() + 1e-6)
        assert abs(got[c].to_numpy() - want.to_numpy()).max() < 1e-9
