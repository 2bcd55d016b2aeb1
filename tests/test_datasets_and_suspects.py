"""Training sets fitted on training flows, and capture files per suspect, against plain computations."""

import hashlib
import os
import struct
from collections import defaultdict

import numpy as np
import pytest

from flowforge.plans import captures as jobs
from flowforge.plans import datasets
from flowforge.plans.etl import packet_flow_table
from flowforge.sources import capture_format, captures
from flowforge.sources.packet_export import type_packets
from tests.test_captures import GET, PUB, SYN, SYNACK, pcap, pcapng

SCALED = ["duration", "pkt_count", "byte_count", "mean_win_size"]


def test_training_dataset_follows_its_training_flows(spark, sf0001, monkeypatch, scratch):
    monkeypatch.setattr(datasets, "run_dir", lambda *_: scratch)
    got = datasets.training_dataset(spark, sf0001).toPandas().set_index("session_id").sort_index()
    flows = packet_flow_table(type_packets(spark.read.parquet(f"{sf0001}/packet_fields.parquet")))
    flows = flows.select("session_id", "label", "flow_start", "src_ip", "dst_ip", *SCALED).toPandas().set_index("session_id")
    flows = flows[flows[["flow_start", "src_ip", "dst_ip"]].notna().all(axis=1) & (flows["duration"] >= 0)].sort_index()
    assert got.index.equals(flows.index) and got["label"].equals(flows["label"])
    for _, rows in got.groupby("label"):
        n = len(rows)
        sizes = rows["split"].value_counts()
        assert [sizes.get(s, 0) for s in datasets.SETS] == [n * 70 // 100, n * 85 // 100 - n * 70 // 100, n - n * 85 // 100]
    train = got["split"] == "train"
    for c in SCALED:
        x = flows[c].astype(float)
        x = x.fillna(x[train].median())
        low, high = x[train].min(), x[train].max()
        assert np.allclose(got[c], (x - low) / (high - low), rtol=1e-9, atol=1e-12)
    for name in datasets.SETS:
        lines = spark.read.csv(f"{scratch}/csv/{name}", header=True)
        stored = spark.read.parquet(f"{scratch}/sets/split={name}")
        assert lines.count() == stored.count() == (got["split"] == name).sum()
        assert lines.columns == stored.columns
    assert int(spark.read.csv(f"{scratch}/report", header=True).first()["n_records"]) == len(got)


def test_other_sets_do_not_touch_training_rows(spark):
    schema = "session_id string, split string, a double, b int, same int, unseen double"
    train = [("t1", "train", 1.0, 10, 4, None), ("t2", "train", None, 20, 4, None), ("t3", "train", 5.0, None, 4, None)]
    first = spark.createDataFrame(train + [("v", "val", 9.0, 40, 5, 1.0), ("e", "test", None, None, None, None)], schema)
    second = spark.createDataFrame(train + [("v", "val", -1e9, 0, 4, None)], schema)
    rows, scaler, constant = datasets.prepare_sets(first)
    assert constant == ["same"]
    got = {r["session_id"]: tuple(r)[2:] for r in rows.collect()}
    assert got == {"t1": (0.0, 0.0, 0.0, None), "t2": (0.5, 1.0, 0.0, None), "t3": (1.0, 0.5, 0.0, None),
                   "v": (2.0, 3.0, 0.0, None), "e": (0.5, 0.5, 0.0, None)}
    again = datasets.prepare_sets(second)[0].where("split = 'train'").collect()
    assert {r["session_id"]: tuple(r)[2:] for r in again} == {k: v for k, v in got.items() if k[0] == "t"}
    assert datasets.prepare_sets(first.limit(0))[0].count() == 0


def _suspect_files(files: dict[str, bytes], packets: dict) -> dict:
    """The capture file of each suspect and its sessions, in plain loops over all frames."""
    keys = defaultdict(list)
    for path, content in files.items():
        for fr in capture_format.walk(content)[0]:
            p = packets[path, fr.seq]
            ends = [sorted(ends, key=lambda e: (e is not None, str(e))) for ends in
                    ((p["ip_src"], p["ip_dst"]), (p["src_port"], p["dst_port"]))]
            keys[str(ends), p["ip_proto"]].append((fr.ts_us, p["source_file"], fr.seq, path, fr, p["ip_src"], p["ip_dst"]))
    found = defaultdict(list)
    for frames in keys.values():
        frames.sort(key=lambda f: f[:4])
        sessions = []
        for f in frames:
            if not sessions or f[0] - sessions[-1][-1][0] > 120_000_000:
                sessions.append([])
            sessions[-1].append(f)
        for s in sessions:
            seconds, size = (s[-1][0] - s[0][0]) / 1e6, sum(f[4].orig_len for f in s)
            odd = (len(s) <= 3 and seconds < 1) or len(s) / max(seconds, 1e-9) > 1000 or (size > 1e6 and seconds < 60)
            if odd and s[0][5] and s[0][6]:
                found[s[0][5]].append(s)
    out = {}
    for ip, sessions in found.items():
        data = struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 262144, 1)
        frames = sorted((f for s in sessions for f in s), key=lambda f: (f[0], f[3], f[2]))
        for f in frames:
            data += struct.pack("<IIII", f[0] // 1_000_000, f[0] % 1_000_000, len(f[4].data), f[4].orig_len) + f[4].data
        out[ip] = (len(sessions), len(frames), data)
    return out


@pytest.mark.parametrize("made_up", [True, False])
def test_suspects_get_their_frames(spark, made_up, scratch, request):
    if made_up:  # frames invented for the test
        rows = [("file:/in/a.pcap", pcap([SYN, SYNACK, GET])), ("file:/in/b.pcapng", pcapng([PUB])), ("file:/in/c.pcap", b"")]
        files = spark.createDataFrame(rows, "path string, content binary")
    else:
        files = spark.read.parquet(request.getfixturevalue("sf0001") + "/capture_files.parquet")
    listing = captures.capture_listing(files)
    got = {r["src_ip"]: r for r in jobs.export_suspects(spark, listing, scratch).collect()}
    packets = {(r["path"], r["pkt_seq"]): r for r in captures.packets_from_captures(listing, False, keep=("path",)).collect()}
    want = _suspect_files({r["path"]: bytes(r["content"]) for r in listing.collect()}, packets)
    assert got.keys() == want.keys() and got
    for ip, (sessions, frames, data) in want.items():
        assert tuple(got[ip]) == (ip, sessions, frames, len(data), hashlib.md5(data).hexdigest())
        with open(f"{scratch}/suspects/{ip}.pcap", "rb") as f:
            assert f.read() == data
    assert sorted(n for n in os.listdir(f"{scratch}/suspects") if not n.startswith(".")) == sorted(f"{ip}.pcap" for ip in want)
