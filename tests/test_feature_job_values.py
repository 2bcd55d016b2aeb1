"""Values that the feature jobs write, and monitoring results, against plain computations over the same rows."""

import math

import numpy as np
import pandas as pd
import pytest

from flowforge.operators import cleaning, flows as flow_ops, hosts, scaling
from flowforge.plans import captures, connections, etl, flow_batch, flow_records, packets
from flowforge.sources.tables import read_table
from flowforge.streaming import jobs as streaming
from tests.compare import frames_equal

# Made up: two flows that cleaning drops, gaps in whole and fractional columns, one column with a single value.
FLOWS = [
    ("a", "1.1.1.1", "2.2.2.2", 10.0, 1.0, 1, None, 5, "DoS", 1),
    ("b", "1.1.1.1", "2.2.2.2", 11.0, 3.0, 4, 0.5, 5, "Normal", 0),
    ("c", "1.1.1.1", "2.2.2.2", 12.0, 2.0, None, float("nan"), 5, "DoS", 1),
    ("d", "1.1.1.1", "2.2.2.2", 13.0, 0.0, 2, 2.5, None, "DoS", 1),
    ("e", "1.1.1.1", "2.2.2.2", 13.0, 4.0, 3, 1.0, 5, "DoS", 1),
    ("no host", None, "2.2.2.2", 14.0, 9.0, 99, 99.0, 7, "Normal", 0),
    ("ends before it starts", "1.1.1.1", "2.2.2.2", 15.0, -1.0, 99, 99.0, 8, "Normal", 0),
]
FLOWS_SCHEMA = ("session_id string, src_ip string, dst_ip string, flow_start double, duration double, pkt_count int, "
                "mean_iat double, proto int, label string, is_attack int")


def test_hand_worked_feature_job(spark, scratch):
    report = etl.feature_job(spark.createDataFrame(FLOWS, FLOWS_SCHEMA), scratch).collect()
    assert [tuple(r) for r in report] == [(5, 9, "min-max", 4, 1, 80.0, "DoS:4; Normal:1")]
    got = {r.session_id: r.asDict() for r in spark.read.parquet(f"{scratch}/flows").collect()}
    assert set(got) == set("abcde") and "proto" not in got["a"]
    # Medians: 2.5 packets, cut to 2 as in a whole column, and 1.0 s.
    assert {k: r["pkt_count"] for k, r in got.items()} == pytest.approx({"a": 0, "b": 1, "c": 1 / 3, "d": 1 / 3, "e": 2 / 3})
    assert {k: r["mean_iat"] for k, r in got.items()} == {"a": 0.25, "b": 0, "c": 0.25, "d": 1, "e": 0.25}
    assert {k: r["duration"] for k, r in got.items()} == {"a": 0.25, "b": 0.75, "c": 0.5, "d": 0, "e": 1}
    reasons = {r.session_id: r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert reasons == {"no host": "no_ip", "ends before it starts": "bad_duration"}


def expected_features(flows: pd.DataFrame, whole: set[str]) -> pd.DataFrame:
    """Clean and min-max scale a flow table, column by column."""
    flows = flows[flows.flow_start.notna() & flows.src_ip.notna() & flows.dst_ip.notna() & (flows.duration >= 0)].copy()
    for name in flows.columns:
        if not pd.api.types.is_numeric_dtype(flows[name]):
            continue
        values = flows[name].astype("float64").replace([math.inf, -math.inf], math.nan)
        if values.notna().any():
            median = values.median()
            values = values.fillna(math.trunc(median) if name in whole else median)
            if values.nunique() == 1 and len(values) > 1:
                del flows[name]
                continue
            if name not in scaling.FLOW_EXCLUDE:
                values = (values - values.min()) / (values.max() - values.min())
        flows[name] = values
    return flows


@pytest.mark.parametrize("module, job", [(etl, "packet_export_etl"), (etl, "flow_csv_etl"), (captures, "capture_etl")])
def test_feature_jobs_write_what_their_flows_give(spark, sf0001, scratch, monkeypatch, module, job):
    given = []

    def noting(flows, out_dir, *args):
        given.append(flows.persist())
        return etl_feature_job(given[0], scratch, *args)

    etl_feature_job = etl.feature_job
    monkeypatch.setattr(module, "feature_job", noting)
    report = getattr(module, job)(spark, sf0001).first()
    written = spark.read.parquet(f"{scratch}/flows")
    want = expected_features(given[0].toPandas(), cleaning.integer_columns(given[0]))
    given[0].unpersist()
    assert frames_equal(written.toPandas(), want, atol=1e-9) is None
    assert (report.n_records, report.n_features, report.n_attack) == (len(want), len(want.columns), int((want.is_attack == 1).sum()))
    as_text = spark.read.schema(written.schema).csv(f"{scratch}/flows_csv", header=True)
    assert frames_equal(as_text.toPandas(), written.toPandas()) is None


def test_quarantined_flows_and_records(spark, sf0001):
    flows = packets.flow_validity(spark, sf0001).where("not kept")
    held = packets.flow_quarantine(spark, sf0001)
    assert {tuple(r) for r in held.select("session_id", "reason").collect()} == {(r.session_id, r.reason) for r in flows.collect()}

    records = read_table(spark, sf0001, "flow_records").toPandas()
    blank = lambda v: v is None or not v.strip()
    want = {}
    for r in records.itertuples():
        reasons = [name for name, hit in (("no_start", pd.isna(r.stime)), ("no_ip", blank(r.saddr) or blank(r.daddr)),
                                          ("bad_duration", pd.isna(r.dur) or r.dur < 0)) if hit]
        if reasons:
            want[r.csv_file, r.pkSeqID] = reasons
    got = flow_records.flow_csv_quarantine(spark, sf0001).collect()
    assert {(r.csv_file, r.pkSeqID): r.reasons for r in got} == want and want


def test_approximate_medians_lie_in_the_middle(spark, sf0001):
    kept = cleaning.drop_incomplete(read_table(spark, sf0001, "flow_batch")).toPandas()
    rows = flow_batch.approx_median_fill(spark, sf0001).collect()
    assert len(rows) > 20
    for r in rows:
        values = kept[r.column].astype("float64").replace([math.inf, -math.inf], math.nan).dropna()
        slack = len(values) / cleaning.SKETCH_ACCURACY + 1
        assert (values < r.approx_median).sum() <= len(values) / 2 + slack
        assert (values <= r.approx_median).sum() >= len(values) / 2 - slack
        assert r.n_filled == len(kept) - len(values)


def test_approximate_destinations_are_close(spark, sf0001):
    exact = {(r.ip_src, r.window): r for r in hosts.host_window_stats(
        read_table(spark, sf0001, "conn_log").where("ip_dst is not null")).collect()}
    got = {(r.ip_src, r.window): r for r in connections.approx_unique_dst(spark, sf0001).collect()}
    assert set(exact) <= set(got)
    assert all(abs(got[k].unique_dst_approx - r.unique_dst) <= max(1, 0.05 * r.unique_dst) for k, r in exact.items())


def test_saved_scaler_on_a_new_batch(spark, sf0001):
    batch = read_table(spark, sf0001, "flow_batch").toPandas().set_index("session_id")
    saved = read_table(spark, sf0001, "scaler_params").toPandas().set_index("column")
    found = flow_batch.scaler_range_violations(spark, sf0001).collect()
    assert {r.column for r in found} == {c for c, s in saved.iterrows() if c in batch and s.method == "min-max" and not s.all_na}
    for r in found:
        values, limits = batch[r.column].astype("float64"), saved.loc[r.column]
        assert (r.below, r.above, r.n_missing) == ((values < limits["min"]).sum(), (values > limits["max"]).sum(), values.isna().sum())

    scaled = streaming.stream_flow_scaling(spark, sf0001).toPandas().set_index("session_id").reindex(batch.index)
    for name in ("pkt_count", "byte_count", "duration"):
        low, high = saved.loc[name, ["min", "max"]]
        want = (batch[name].astype("float64") - low) / (high - low)
        assert np.allclose(scaled[name].astype("float64"), want, equal_nan=True)


def test_unlabelled_captures_with_one_entropy_for_all_flows(spark, sf0001, scratch):
    listing = captures.captures.capture_listing(read_table(spark, sf0001, "capture_files"))
    report = captures.capture_features(listing, scratch, label=False, entropy_scope="table", method="z-score").first()
    assert (report.normalize_method, report.n_attack, report.label_distribution) == ("z-score", None, None)
    written = spark.read.parquet(f"{scratch}/flows")
    assert report.n_records == written.count() > 0
    assert not {"label", "is_attack", "tcp_flag_entropy"} & set(written.columns)
    # Made up: three and two flags set.
    flags = spark.createDataFrame([(1, 0, 1, 0, 1), (0, 0, 0, 1, 1)], "has_syn int, has_fin int, has_rst int, has_psh int, has_ack int")
    assert [r.tcp_flag_entropy for r in flow_ops.with_table_flag_entropy(flags).collect()] == pytest.approx([math.log2(5)] * 2)
