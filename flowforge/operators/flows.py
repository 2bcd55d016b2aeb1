"""Packets -> two-way 5-tuple sessions -> the 50-column flow table.

``packet_sessions`` keys and sessionizes packets; ``flow_table`` aggregates
them in one grouped aggregation (36 columns) and derives 14 more per row.
Every aggregate is partial-aggregation friendly (count, sum, min, max, mean,
sample deviation, bitwise OR, mode, any value), so a hot session is reduced
map-side before its shuffle.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowforge.functions.flow import flow_key, is_iot_port, port_class, protocol_name
from flowforge.operators.sessions import sessionize

SESSION_TIMEOUT_S = 120
# Default time slice for spreading one flow key over several tasks.
DEFAULT_SLICE_S = 60
US = 1_000_000

# TCP flag bits: FIN, SYN, RST, PSH, ACK.
FLAG_BITS = {"has_syn": 0x02, "has_fin": 0x01, "has_rst": 0x04, "has_psh": 0x08, "has_ack": 0x10}

# Rate guard for zero-length flows, and indicator thresholds.
MIN_DURATION_S = 1e-9
SCAN_MAX_PACKETS = 3
SCAN_MAX_DURATION_S = 1
FLOOD_MIN_RATE = 1000
EXFIL_MIN_BYTES = 1e6
EXFIL_MAX_DURATION_S = 60

IDENTITY_COLUMNS = ("src_ip", "dst_ip", "src_port", "dst_port", "proto", "source_file")

AGGREGATED_COLUMNS = (
    "session_id", "src_ip", "dst_ip", "src_port", "dst_port", "proto",
    "flow_start", "flow_end", "duration", "pkt_count", "byte_count",
    "mean_pkt_len", "min_pkt_len", "max_pkt_len", "std_pkt_len",
    "pkt_rate", "byte_rate", "mean_ttl", "min_ttl", "mean_win_size", "mean_ack_rtt",
    "tcp_flags_agg", "has_syn", "has_fin", "has_rst", "has_psh", "has_ack", "icmp_type_mode",
    "mean_iat", "std_iat", "min_iat", "max_iat", "has_dns", "has_http", "has_mqtt", "source_file",
)
DERIVED_COLUMNS = (
    "pkt_per_byte", "byte_per_sec_log", "pkt_per_sec_log", "duration_log",
    "is_bidirectional", "tcp_flag_entropy", "iat_cv",
    "port_class_src", "port_class_dst", "proto_name", "is_iot_proto",
    "scan_indicator", "flood_indicator", "exfil_indicator",
)
FLOW_COLUMNS = AGGREGATED_COLUMNS + DERIVED_COLUMNS


def packet_sessions(packets: DataFrame, timeout_s: int = SESSION_TIMEOUT_S, slice_s: int = DEFAULT_SLICE_S,
                    order: tuple[str, ...] = ("source_file", "pkt_seq")) -> DataFrame:
    """Add ``flow_id``, ``delta_t`` (s), ``is_start``, ``session_no`` and ``session_id``.

    Order within a key: ``ts_us`` (missing first), then ``order``.
    A gap of exactly ``timeout_s`` continues the session.
    """
    keyed = packets.withColumn(
        "flow_id", flow_key("ip_src", "ip_dst", "src_port", "dst_port", "ip_proto"))
    out = sessionize(keyed, ["flow_id"], "ts_us", order,
                     timeout=timeout_s * US, slice_width=slice_s * US, delta_col="_delta_us")
    return (out.withColumn("delta_t", F.col("_delta_us") / F.lit(float(US)))
            .withColumn("session_id", F.concat_ws("_", "flow_id", F.col("session_no").cast("string")))
            .drop("_delta_us"))


def _seconds(us: Column) -> Column:
    return us / F.lit(float(US))


def _safe_rate(amount: Column, duration: Column) -> Column:
    return F.when(duration.isNotNull(), amount / F.greatest(duration, F.lit(MIN_DURATION_S)))


def flow_aggregates(sessions: DataFrame, iat_scope: str = "key") -> DataFrame:
    """One row per session with the 36 aggregated flow columns.

    ``iat_scope='key'`` takes inter-arrival gaps per flow key before sessions are
    cut, so a later session carries the idle gap that opened it; ``'session'``
    counts only gaps inside the session.
    """
    if iat_scope not in ("key", "session"):
        raise ValueError(f"iat_scope must be 'key' or 'session', not {iat_scope!r}")
    gap = F.col("delta_t") if iat_scope == "key" else F.when(~F.col("is_start"), F.col("delta_t"))
    first = F.struct(F.col("ip_src").alias("src_ip"), F.col("ip_dst").alias("dst_ip"),
                     "src_port", "dst_port", F.col("ip_proto").alias("proto"), "source_file")
    agg = (sessions.withColumn("_gap", gap)
           .groupBy("flow_id", "session_no")
           .agg(F.any_value(F.when(F.col("is_start"), first), ignoreNulls=True).alias("_first"),
                F.min("ts_us").alias("_t0"), F.max("ts_us").alias("_t1"),
                F.count(F.lit(1)).alias("pkt_count"),
                F.sum("frame_len").alias("_bytes"),
                F.avg("frame_len").alias("mean_pkt_len"),
                F.min("frame_len").cast("double").alias("min_pkt_len"),
                F.max("frame_len").cast("double").alias("max_pkt_len"),
                F.stddev_samp("frame_len").alias("std_pkt_len"),
                F.avg("ip_ttl").alias("mean_ttl"),
                F.min("ip_ttl").cast("double").alias("min_ttl"),
                F.avg("tcp_window_size_value").alias("mean_win_size"),
                F.avg("tcp_analysis_ack_rtt").alias("mean_ack_rtt"),
                F.bit_or("tcp_flags").alias("tcp_flags_agg"),
                F.mode("icmp_type", deterministic=True).alias("icmp_type_mode"),
                F.avg("_gap").alias("mean_iat"), F.stddev_samp("_gap").alias("std_iat"),
                F.min("_gap").alias("min_iat"), F.max("_gap").alias("max_iat"),
                (F.count("dns_qry_name") > 0).cast("int").alias("has_dns"),
                (F.count("http_request_method") > 0).cast("int").alias("has_http"),
                (F.count("mqtt_msgtype") > 0).cast("int").alias("has_mqtt")))
    duration = _seconds(F.col("_t1") - F.col("_t0"))
    flags = F.coalesce(F.col("tcp_flags_agg"), F.lit(0))
    return (agg
            .withColumn("session_id", F.concat_ws("_", "flow_id", F.col("session_no").cast("string")))
            .withColumn("flow_start", _seconds(F.col("_t0")))
            .withColumn("flow_end", _seconds(F.col("_t1")))
            .withColumn("duration", duration)
            .withColumn("byte_count", F.coalesce(F.col("_bytes"), F.lit(0)).cast("bigint"))
            .withColumn("pkt_rate", _safe_rate(F.col("pkt_count"), F.col("duration")))
            .withColumn("byte_rate", _safe_rate(F.col("byte_count"), F.col("duration")))
            .withColumns({name: ((flags.bitwiseAND(F.lit(bit))) > 0).cast("int")
                          for name, bit in FLAG_BITS.items()})
            .select(*[F.col(f"_first.{c}").alias(c) if c in IDENTITY_COLUMNS else F.col(c)
                      for c in AGGREGATED_COLUMNS]))


def _indicator(cond: Column) -> Column:
    return cond.cast("int")


def derive_flow_features(flows: DataFrame) -> DataFrame:
    """Add the 14 per-row derived columns (ratios, logs, classes, indicators)."""
    c = F.col
    n_flags = sum((c(name) for name in FLAG_BITS), F.lit(0))
    return flows.withColumns({
        "pkt_per_byte": c("pkt_count") / F.greatest(c("byte_count"), F.lit(1)),
        "byte_per_sec_log": F.log1p("byte_rate"),
        "pkt_per_sec_log": F.log1p("pkt_rate"),
        "duration_log": F.log1p("duration"),
        "is_bidirectional": ((c("has_syn") == 1) & (c("has_ack") == 1)).cast("int"),
        "tcp_flag_entropy": F.when(n_flags > 0, F.log2(n_flags.cast("double"))).otherwise(F.lit(0.0)),
        "iat_cv": F.when(c("std_iat").isNotNull(),
                         c("std_iat") / F.greatest(c("mean_iat"), F.lit(MIN_DURATION_S))),
        "port_class_src": port_class("src_port"),
        "port_class_dst": port_class("dst_port"),
        "proto_name": protocol_name("proto"),
        "is_iot_proto": is_iot_port("dst_port"),
        "scan_indicator": _indicator((c("pkt_count") <= SCAN_MAX_PACKETS)
                                     & (c("duration") < SCAN_MAX_DURATION_S)),
        "flood_indicator": _indicator(c("pkt_rate") > FLOOD_MIN_RATE),
        "exfil_indicator": _indicator((c("byte_count") > EXFIL_MIN_BYTES)
                                      & (c("duration") < EXFIL_MAX_DURATION_S)),
    })


def with_table_flag_entropy(flows: DataFrame) -> DataFrame:
    """Replace ``tcp_flag_entropy`` by the entropy over the flag indicators of all flows, one value for the whole table.

    The table should be stored: it is read once for the total.
    """
    n_set = flows.agg(F.sum(sum((F.col(name) for name in FLAG_BITS), F.lit(0)))).first()[0]
    return flows.withColumn("tcp_flag_entropy", F.lit(log2(n_set) if n_set else 0.0))


def is_suspicious() -> Column:
    """Whether a flow looks like a scan, a flood or exfiltration."""
    return (F.col("scan_indicator") == 1) | (F.col("flood_indicator") == 1) | (F.col("exfil_indicator") == 1)


def flow_table(packets: DataFrame, timeout_s: int = SESSION_TIMEOUT_S, slice_s: int = DEFAULT_SLICE_S,
               iat_scope: str = "key") -> DataFrame:
    """Typed packets -> the 50-column flow table, one row per session."""
    sessions = packet_sessions(packets, timeout_s=timeout_s, slice_s=slice_s)
    return derive_flow_features(flow_aggregates(sessions, iat_scope=iat_scope)).select(*FLOW_COLUMNS)


def direction_counters(sessions: DataFrame) -> DataFrame:
    """Per session: forward/backward packets and bytes and their ratios.

    Forward packets share the ip_src and src_port of the session's first packet
    (NULLs matching). Packets are summed per (session, source endpoint) -- a
    handful of rows per session, reduced map-side -- and the endpoint holding
    the session's first packet is the forward one. Two aggregations, no join.
    """
    by_end = (sessions.groupBy("session_id", "ip_src", "src_port")
              .agg(F.count(F.lit(1)).alias("_p"), F.coalesce(F.sum("frame_len"), F.lit(0)).alias("_b"),
                   F.max(F.col("is_start").cast("int")).alias("_fwd")))
    fwd = F.col("_fwd") == 1
    out = (by_end.groupBy("session_id")
           .agg(F.sum(F.when(fwd, F.col("_p")).otherwise(0)).cast("bigint").alias("packets_fwd"),
                F.sum(F.when(fwd, 0).otherwise(F.col("_p"))).cast("bigint").alias("packets_bwd"),
                F.sum(F.when(fwd, F.col("_b")).otherwise(0)).cast("bigint").alias("bytes_fwd"),
                F.sum(F.when(fwd, 0).otherwise(F.col("_b"))).cast("bigint").alias("bytes_bwd")))
    return out.withColumns({
        "bytes_ratio": F.col("bytes_fwd") / (F.col("bytes_bwd") + 1),
        "packets_ratio": F.col("packets_fwd") / (F.col("packets_bwd") + 1),
    })
