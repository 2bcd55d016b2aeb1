"""Sessions and flow features on a hand-worked nine-packet case, and invariance properties."""

from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from flowforge.operators import flows, sessions
from flowforge.plans.etl import label_flows
from flowforge.sources.packet_export import PACKET_SCHEMA

A, B, C = "10.0.0.1", "10.0.0.2", "10.0.0.3"
T0 = 1_700_000_000_000_000


def us(seconds):
    return T0 + int(round(seconds * 1_000_000))


# (seq, t, src, dst, sport, dport, proto, len, flags, icmp, file)
CASE = [
    (1, 0, A, B, 40000, 1883, 6, 60, 0x02, None, "Normal_mqtt.pcap"),
    (2, 0.5, B, A, 1883, 40000, 6, 60, 0x12, None, "Normal_mqtt.pcap"),
    (3, 1.5, A, B, 40000, 1883, 6, 120, 0x18, None, "Normal_mqtt.pcap"),
    (4, 121.5, A, B, 40000, 1883, 6, 80, 0x11, None, "Normal_mqtt.pcap"),
    (5, 242, B, A, 1883, 40000, 6, 40, 0x04, None, "Normal_mqtt.pcap"),
    (6, 10, C, B, None, None, 1, 100, None, 8, "DoS_icmp.pcap"),
    (7, 10.25, B, C, None, None, 1, 100, None, 0, "DoS_icmp.pcap"),
    (8, 20, C, B, 50000, 53, 17, 70, None, None, "DDoS_dns.pcap"),
    (9, 30, None, None, None, None, None, 42, None, None, "capture.pcap"),
]


@pytest.fixture(scope="module")
def packets(spark):
    rows = [(f, s, us(t), src, dst, sp, dp, pr, ln, None, fl, None, None, ic, None, None, None)
            for (s, t, src, dst, sp, dp, pr, ln, fl, ic, f) in CASE]
    return spark.createDataFrame(rows, PACKET_SCHEMA)


def test_hand_worked_flows(packets):
    got = {r["session_id"]: r for r in label_flows(flows.flow_table(packets)).collect()}
    assert set(got) == {"10.0.0.1_10.0.0.2_1883_40000_6_1", "10.0.0.1_10.0.0.2_1883_40000_6_2",
                        "10.0.0.2_10.0.0.3_53_50000_17_1", "10.0.0.2_10.0.0.3_NA_NA_1_1",
                        "NA_NA_NA_NA_NA_1"}
    s1 = got["10.0.0.1_10.0.0.2_1883_40000_6_1"]
    assert (s1.src_ip, s1.pkt_count, s1.byte_count, s1.duration) == (A, 4, 320, 121.5)
    assert s1.mean_iat == pytest.approx(40.5) and s1.tcp_flags_agg == 27
    assert s1.tcp_flag_entropy == pytest.approx(2.0) and s1.is_iot_proto == 1 and s1.label == "Normal"
    assert (s1.scan_indicator, s1.flood_indicator) == (0, 0)
    s2 = got["10.0.0.1_10.0.0.2_1883_40000_6_2"]
    assert (s2.src_ip, s2.pkt_count, s2.byte_count, s2.duration) == (B, 1, 40, 0.0)
    assert s2.mean_iat == pytest.approx(120.5) and s2.tcp_flags_agg == 4 and s2.tcp_flag_entropy == 0
    assert (s2.scan_indicator, s2.flood_indicator, s2.is_iot_proto) == (1, 1, 0)
    dns = got["10.0.0.2_10.0.0.3_53_50000_17_1"]
    assert (dns.src_ip, dns.byte_count, dns.mean_iat, dns.label) == (C, 70, None, "DDoS")
    icmp = got["10.0.0.2_10.0.0.3_NA_NA_1_1"]
    assert (icmp.pkt_count, icmp.byte_count, icmp.duration, icmp.icmp_type_mode) == (2, 200, 0.25, 0)
    assert (icmp.scan_indicator, icmp.flood_indicator, icmp.label) == (1, 0, "DoS")
    none = got["NA_NA_NA_NA_NA_1"]
    assert (none.src_ip, none.pkt_count, none.label, none.is_attack) == (None, 1, "Unknown", 1)


def test_gap_of_exactly_timeout_continues(spark):
    rows = [("f", i, us(t), A, B, 1, 2, 6, 60, None, None, None, None, None, None, None, None)
            for i, t in enumerate([0, 120, 240.000001])]
    s = flows.packet_sessions(spark.createDataFrame(rows, PACKET_SCHEMA))
    assert [r.session_no for r in s.orderBy("pkt_seq").collect()] == [1, 1, 2]


@pytest.mark.parametrize("slice_s", [1, 7, 60, 10**7])
def test_sessions_ignore_slice_width(spark, sf0001, slice_s):
    from flowforge.plans.packets import typed_packets
    packets = typed_packets(spark, sf0001)
    base = flows.packet_sessions(packets, slice_s=60).select("source_file", "pkt_seq", "session_id", "delta_t")
    other = flows.packet_sessions(packets, slice_s=slice_s).select("source_file", "pkt_seq", "session_id", "delta_t")
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_packets_and_bytes_conserved(spark, sf0001):
    from flowforge.plans.packets import typed_packets
    packets = typed_packets(spark, sf0001)
    f = flows.flow_table(packets)
    totals = f.agg(F.sum("pkt_count"), F.sum("byte_count")).first()
    want = packets.agg(F.count(F.lit(1)), F.coalesce(F.sum("frame_len"), F.lit(0))).first()
    assert tuple(totals) == tuple(want)


def test_result_ignores_partitioning(spark, sf0001):
    from flowforge.plans.packets import typed_packets
    packets = typed_packets(spark, sf0001)
    a = flows.flow_table(packets.repartition(1)).select("session_id", "pkt_count", "mean_iat")
    b = flows.flow_table(packets.repartition(13)).select("session_id", "pkt_count", "mean_iat")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_key_ignores_direction(spark):
    from flowforge.functions.flow import flow_key
    df = spark.createDataFrame([(A, B, 1, 2, 6), (B, A, 2, 1, 6), (A, None, 1, 2, 6), (A, B, None, 2, None)],
                               "a string, b string, pa int, pb int, p int")
    keys = [r[0] for r in df.select(flow_key("a", "b", "pa", "pb", "p")).collect()]
    assert keys == ["10.0.0.1_10.0.0.2_1_2_6", "10.0.0.1_10.0.0.2_1_2_6", "NA_NA_1_2_6", "10.0.0.1_10.0.0.2_NA_NA_NA"]


@pytest.fixture(scope="module")
def flood(spark):
    """Made up: one conversation with most packets in one second, many at the same time or without a time."""
    return spark.range(6000).selectExpr(
        "'f' as source_file", "id as pkt_seq", "'k' as key",
        "case when id % 50 = 0 then null when id < 5000 then 1000000 + (id * 7919 % 997) * (id % 3)"
        " else id * 40000 * (id % 2 + 1) end as ts")


@pytest.mark.parametrize("broadcast_cuts", [10**5, 1])
def test_flood_within_one_slice_is_cut_further(flood, monkeypatch, broadcast_cuts):
    monkeypatch.setattr(sessions, "BROADCAST_CUTS", broadcast_cuts)
    order = ["source_file", "pkt_seq"]
    rows = sorted(flood.collect(), key=lambda r: (r.ts is not None, r.ts or 0, r.pkt_seq))
    want, previous, number = {}, None, 0
    for row in rows:
        gap = None if row.ts is None or previous is None else row.ts - previous
        number += gap is None or gap > 50_000
        want[row.pkt_seq] = (gap, number)
        previous = row.ts
    args = dict(timeout=50_000, slice_width=60_000_000, slice_rows=100)
    got = sessions.sessionize(flood, ["key"], "ts", order, **args)
    assert {r.pkt_seq: (r.delta, r.session_no) for r in got.collect()} == want
    found = [gap for gap, _ in want.values() if gap is not None]
    times = sessions.gaps(flood, ["key"], "ts", order, slice_width=60_000_000, slice_rows=100).collect()
    assert {r.pkt_seq: r.gap for r in times} == {seq: gap for seq, (gap, _) in want.items()}
    assert {(round(r.gap_mean, 6), round(r.gap_sd, 4)) for r in times} == {(round(mean(found), 6), round(stdev(found), 4))}

    pieces = sessions._with_slice(flood, ["key"], "ts", order, 60_000_000, 100).groupBy("_slice", "_piece").count().collect()
    assert len(pieces) > 20 and max(r["count"] for r in pieces) < 1200


def test_short_slices_count_events_without_time(spark):
    rows = [("a", None, 1), ("a", None, 2), ("a", None, 3), ("a", 10, 4), ("a", 75, 5), ("a", 300, 6), (None, None, 7), (None, 5, 8)]
    events = spark.createDataFrame(rows, "key string, ts bigint, n int")
    for width in (7, 60, 10_000):
        got = sessions.sessionize(events, ["key"], "ts", ["n"], timeout=120, slice_width=width).orderBy("n").collect()
        assert [r["session_no"] for r in got] == [1, 2, 3, 4, 4, 5, 1, 2]
        assert [r["delta"] for r in got] == [None, None, None, None, 65, 225, None, None]
