"""Jobs over the packet field export: typing, checks, sessions and per-session flow features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowforge.functions.flow import attack_flag, label_from_name
from flowforge.operators import cleaning, flows
from flowforge.plans.common_sql import (FLOW_BASE_CTE, LABEL_CASE, SESSIONS_CTE,
                                        TYPED_PACKETS_CTE)
from flowforge.session import cut_lineage, run_dir
from flowforge.sources import packet_export
from flowforge.sources.tables import read_table


def typed_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return packet_export.type_packets(read_table(spark, data_dir, "packet_fields"))


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.packet_sessions(typed_packets(spark, data_dir))


def _flow_aggregates(spark: SparkSession, data_dir: str, iat_scope: str = "key") -> DataFrame:
    return flows.flow_aggregates(sessions(spark, data_dir), iat_scope=iat_scope)


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.derive_flow_features(_flow_aggregates(spark, data_dir))


def packet_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed packets with unified ports; invalid text becomes NULL."""
    return typed_packets(spark, data_dir)


PACKET_TYPING_SQL = "WITH " + TYPED_PACKETS_CTE + "\nSELECT * FROM typed"


def packet_field_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported field: rows, missing, invalid and valid values. Rows with invalid fields are stored apart."""
    export = read_table(spark, data_dir, "packet_fields")
    packet_export.invalid_rows(export).write.parquet(run_dir(spark, "packet_field_validation") + "/rejected")
    return packet_export.field_validation(export)


def packet_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: export rows with at least one invalid field, with the field names."""
    return packet_export.invalid_rows(read_table(spark, data_dir, "packet_fields"))


def packet_duplicate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames exported more than once (same file and position), and whether copies are identical."""
    return packet_export.duplicate_frames(read_table(spark, data_dir, "packet_fields"))


PACKET_DUPLICATE_FRAMES_SQL = """
SELECT source_file, pkt_seq, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (frame_time_epoch, ip_src, ip_dst, tcp_srcport, tcp_dstport, udp_srcport, udp_dstport,
                       ip_proto, frame_len, ip_ttl, tcp_flags, tcp_window_size_value, tcp_analysis_ack_rtt,
                       icmp_type, dns_qry_name, http_request_method, mqtt_msgtype)) = 1 AS identical
FROM packet_fields GROUP BY source_file, pkt_seq HAVING count(*) > 1
"""


def file_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file name: attack class by name rules, attack flag, packet rows."""
    export = read_table(spark, data_dir, "packet_fields")
    return (export.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_packets"))
            .select("source_file", label_from_name("source_file").alias("label"),
                    attack_flag(label_from_name("source_file")).alias("is_attack"), "n_packets"))


FILE_LABELS_SQL = f"""
SELECT source_file, {LABEL_CASE.format(c='source_file')} AS label,
  CASE WHEN {LABEL_CASE.format(c='source_file')} = 'Normal' THEN 0 ELSE 1 END AS is_attack,
  CAST(count(*) AS BIGINT) AS n_packets
FROM packet_fields GROUP BY source_file
"""


def packet_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every packet with its two-way 5-tuple key, gap and 120 s idle-timeout session."""
    return sessions(spark, data_dir).select("source_file", "pkt_seq", "flow_id", "delta_t",
                                            "session_no", "session_id")


PACKET_SESSIONS_SQL = "WITH " + SESSIONS_CTE + """
SELECT source_file, pkt_seq, flow_id, delta_t, session_no, session_id FROM sess"""


def heavy_flow_keys(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` flow keys by packets, with sessions, files and share of all packets.

    Counting per key is one partial aggregation; only the top keys (a fixed,
    broadcast-sized set) are sessionized to count their sessions.
    """
    packets = typed_packets(spark, data_dir).withColumn(
        "flow_id", flows.flow_key("ip_src", "ip_dst", "src_port", "dst_port", "ip_proto"))
    per_key = packets.groupBy("flow_id").agg(F.count(F.lit(1)).alias("n_packets"))
    top_keys = per_key.orderBy(F.desc("n_packets"), "flow_id").limit(top).persist()
    total = per_key.agg(F.sum("n_packets")).first()[0] or 0
    heavy = packets.join(F.broadcast(top_keys.select("flow_id")), "flow_id", "left_semi")
    sess = flows.packet_sessions(heavy.drop("flow_id"))
    detail = sess.groupBy("flow_id").agg(F.count_if("is_start").alias("n_sessions"),
                                         F.count_distinct("source_file").alias("n_files"))
    w = Window.orderBy(F.desc("n_packets"), "flow_id")
    return (top_keys.join(F.broadcast(detail), "flow_id")
            .select(F.row_number().over(w).cast("int").alias("rank"), "flow_id",
                    F.col("n_packets").cast("bigint"), F.col("n_sessions").cast("bigint"),
                    F.col("n_files").cast("bigint"),
                    (F.col("n_packets") / F.lit(float(max(total, 1)))).alias("share")))


HEAVY_FLOW_KEYS_SQL = "WITH " + SESSIONS_CTE + """,
per AS (SELECT flow_id, count(*) AS n_packets, sum(CASE WHEN is_start THEN 1 ELSE 0 END) AS n_sessions,
               count(DISTINCT source_file) AS n_files FROM sess GROUP BY flow_id)
SELECT CAST(row_number() OVER (ORDER BY n_packets DESC, flow_id) AS INTEGER) AS rank, flow_id,
  CAST(n_packets AS BIGINT) AS n_packets, CAST(n_sessions AS BIGINT) AS n_sessions, CAST(n_files AS BIGINT) AS n_files,
  n_packets / (SELECT count(*) FROM packet_fields) AS share
FROM per ORDER BY n_packets DESC, flow_id LIMIT 20"""


def packet_traffic_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets, bytes and distinct flow keys per minute, every minute of the span present."""
    from flowforge.operators.analytics import fill_series
    packets = (typed_packets(spark, data_dir).where(F.col("ts_us").isNotNull())
               .withColumn("minute", F.floor(F.col("ts_us") / F.lit(60_000_000)).cast("bigint"))
               .withColumn("flow_id", flows.flow_key("ip_src", "ip_dst", "src_port", "dst_port",
                                                     "ip_proto")))
    per_minute = packets.groupBy("minute").agg(
        F.count(F.lit(1)).alias("packets"),
        F.coalesce(F.sum("frame_len"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_distinct("flow_id").alias("flow_keys"))
    return fill_series(per_minute, "minute", {"packets": 0, "bytes": 0, "flow_keys": 0}).select(
        "minute", F.col("packets").cast("bigint"), F.col("bytes").cast("bigint"),
        F.col("flow_keys").cast("bigint"))


PACKET_TRAFFIC_TIMESERIES_SQL = "WITH " + SESSIONS_CTE.split(",\ngapped AS")[0] + """,
m AS (SELECT CAST(floor(ts_us / 60000000) AS BIGINT) AS minute, frame_len, flow_id FROM keyed WHERE ts_us IS NOT NULL),
agg AS (SELECT minute, count(*) AS packets, coalesce(sum(frame_len), 0) AS bytes, count(DISTINCT flow_id) AS flow_keys
        FROM m GROUP BY minute),
span AS (SELECT range AS minute FROM range((SELECT min(minute) FROM m), (SELECT max(minute) FROM m) + 1))
SELECT span.minute, CAST(coalesce(packets, 0) AS BIGINT) AS packets, CAST(coalesce(bytes, 0) AS BIGINT) AS bytes,
  CAST(coalesce(flow_keys, 0) AS BIGINT) AS flow_keys
FROM span LEFT JOIN agg USING (minute)"""


def dns_domain_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per DNS domain: queries, clients, distinct names and the characters its names carry.

    Many long names under one domain are how data leaves a network in DNS queries.
    """
    name = F.regexp_replace(F.lower("dns_qry_name"), r"\.$", "")
    queries = (typed_packets(spark, data_dir).where("dst_port = 53").select(name.alias("name"), "ip_src")
               .where("name <> ''").withColumn("domain", F.substring_index("name", ".", -2)))
    carried = F.length("name") - F.length("domain")
    dots = F.size(F.split("name", r"\.")) - F.size(F.split("domain", r"\."))
    names = (queries.groupBy("domain", "name").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("domain").agg(F.sum("n").alias("queries"), F.count(F.lit(1)).alias("names"),
                                    F.max(F.length("name")).alias("longest_name"),
                                    F.sum(carried - dots).alias("carried_chars")))
    clients = queries.groupBy("domain").agg(F.count_distinct("ip_src").alias("clients"))
    return names.join(clients, "domain").select("domain", "queries", "clients", "names", "longest_name", "carried_chars")


DNS_DOMAIN_PROFILES_SQL = "WITH " + TYPED_PACKETS_CTE + """,
q AS (SELECT regexp_replace(lower(dns_qry_name), '\\.$', '') AS name, ip_src FROM typed WHERE dst_port = 53),
d AS (SELECT name, ip_src, string_split(name, '.') AS labels FROM q WHERE name <> ''),
l AS (SELECT name, ip_src, array_to_string(labels[-2:], '.') AS domain,
        length(array_to_string(labels[:-3], '')) AS carried FROM d),
n AS (SELECT DISTINCT domain, name, carried FROM l),
c AS (SELECT domain, sum(carried) AS carried_chars FROM n GROUP BY domain)
SELECT domain, CAST(count(*) AS BIGINT) AS queries, CAST(count(DISTINCT ip_src) AS BIGINT) AS clients,
  CAST(count(DISTINCT name) AS BIGINT) AS names, CAST(max(length(name)) AS INTEGER) AS longest_name,
  CAST(any_value(carried_chars) AS BIGINT) AS carried_chars
FROM l JOIN c USING (domain) GROUP BY domain"""


def flow_identity_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: first packet's identity, time span, volume and rates."""
    return _flow_aggregates(spark, data_dir).select(
        "session_id", "src_ip", "dst_ip", "src_port", "dst_port", "proto", "source_file",
        "flow_start", "flow_end", "duration", "pkt_count", "byte_count", "pkt_rate", "byte_rate")


FLOW_IDENTITY_TIMING_SQL = "WITH " + FLOW_BASE_CTE + """
SELECT session_id, src_ip, dst_ip, src_port, dst_port, proto, source_file, flow_start, flow_end, duration,
  pkt_count, byte_count, pkt_rate, byte_rate FROM flow_rates"""


def flow_length_ttl_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: frame length statistics, TTL, TCP window and ACK round-trip means."""
    return _flow_aggregates(spark, data_dir).select(
        "session_id", "mean_pkt_len", "min_pkt_len", "max_pkt_len", "std_pkt_len",
        "mean_ttl", "min_ttl", "mean_win_size", "mean_ack_rtt")


FLOW_LENGTH_TTL_STATS_SQL = "WITH " + SESSIONS_CTE + """
SELECT session_id, avg(frame_len) AS mean_pkt_len, CAST(min(frame_len) AS DOUBLE) AS min_pkt_len,
  CAST(max(frame_len) AS DOUBLE) AS max_pkt_len, stddev_samp(frame_len) AS std_pkt_len,
  avg(ip_ttl) AS mean_ttl, CAST(min(ip_ttl) AS DOUBLE) AS min_ttl, avg(tcp_window_size_value) AS mean_win_size,
  avg(tcp_analysis_ack_rtt) AS mean_ack_rtt
FROM sess GROUP BY session_id"""


def flow_tcp_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: OR of TCP flags, flag indicators, bidirectional marker, flag entropy."""
    return _flows(spark, data_dir).select(
        "session_id", "tcp_flags_agg", "has_syn", "has_fin", "has_rst", "has_psh", "has_ack",
        "is_bidirectional", "tcp_flag_entropy")


FLOW_TCP_FLAGS_SQL = "WITH " + SESSIONS_CTE + """,
f AS (SELECT session_id, bit_or(tcp_flags) AS tcp_flags_agg FROM sess GROUP BY session_id),
h AS (SELECT session_id, tcp_flags_agg,
  CASE WHEN coalesce(tcp_flags_agg, 0) & 2 > 0 THEN 1 ELSE 0 END AS has_syn,
  CASE WHEN coalesce(tcp_flags_agg, 0) & 1 > 0 THEN 1 ELSE 0 END AS has_fin,
  CASE WHEN coalesce(tcp_flags_agg, 0) & 4 > 0 THEN 1 ELSE 0 END AS has_rst,
  CASE WHEN coalesce(tcp_flags_agg, 0) & 8 > 0 THEN 1 ELSE 0 END AS has_psh,
  CASE WHEN coalesce(tcp_flags_agg, 0) & 16 > 0 THEN 1 ELSE 0 END AS has_ack FROM f)
SELECT *, CASE WHEN has_syn = 1 AND has_ack = 1 THEN 1 ELSE 0 END AS is_bidirectional,
  CASE WHEN has_syn + has_fin + has_rst + has_psh + has_ack > 0
       THEN log2(has_syn + has_fin + has_rst + has_psh + has_ack) ELSE 0.0 END AS tcp_flag_entropy
FROM h"""


def flow_icmp_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: most frequent ICMP type (ties to the smallest) and DNS/HTTP/MQTT presence."""
    return _flow_aggregates(spark, data_dir).select(
        "session_id", "icmp_type_mode", "has_dns", "has_http", "has_mqtt")


FLOW_ICMP_APP_SQL = "WITH " + SESSIONS_CTE + """,
icmp AS (SELECT session_id, icmp_type, count(*) AS n FROM sess WHERE icmp_type IS NOT NULL GROUP BY ALL),
mode AS (SELECT session_id, icmp_type AS icmp_type_mode FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY n DESC, icmp_type) AS r FROM icmp) WHERE r = 1),
app AS (SELECT session_id,
  CASE WHEN count(dns_qry_name) > 0 THEN 1 ELSE 0 END AS has_dns,
  CASE WHEN count(http_request_method) > 0 THEN 1 ELSE 0 END AS has_http,
  CASE WHEN count(mqtt_msgtype) > 0 THEN 1 ELSE 0 END AS has_mqtt FROM sess GROUP BY session_id)
SELECT app.session_id, mode.icmp_type_mode, has_dns, has_http, has_mqtt FROM app LEFT JOIN mode USING (session_id)"""


def _iat(spark: SparkSession, data_dir: str, scope: str) -> DataFrame:
    return flows.derive_flow_features(_flow_aggregates(spark, data_dir, iat_scope=scope)).select(
        "session_id", "mean_iat", "std_iat", "min_iat", "max_iat", "iat_cv")


def flow_iat_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: inter-arrival statistics; a later session carries its opening idle gap."""
    return _iat(spark, data_dir, "key")


def flow_iat_session_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: inter-arrival statistics over gaps inside the session only."""
    return _iat(spark, data_dir, "session")


_IAT_SQL = "WITH " + SESSIONS_CTE + """,
g AS (SELECT session_id, {gap} AS gap FROM sess),
s AS (SELECT session_id, avg(gap) AS mean_iat, stddev_samp(gap) AS std_iat, min(gap) AS min_iat, max(gap) AS max_iat
      FROM g GROUP BY session_id)
SELECT *, CASE WHEN std_iat IS NOT NULL THEN std_iat / greatest(mean_iat, 1e-9) END AS iat_cv FROM s"""
FLOW_IAT_STATS_SQL = _IAT_SQL.format(gap="delta_t")
FLOW_IAT_SESSION_SCOPE_SQL = _IAT_SQL.format(gap="CASE WHEN NOT is_start THEN delta_t END")


def flow_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: the 11 derived ratio, log, class, protocol and indicator columns."""
    return _flows(spark, data_dir).select(
        "session_id", "pkt_per_byte", "byte_per_sec_log", "pkt_per_sec_log", "duration_log",
        "port_class_src", "port_class_dst", "proto_name", "is_iot_proto", "scan_indicator",
        "flood_indicator", "exfil_indicator")


def _port_class_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 'unknown' WHEN {c} < 1024 THEN 'well_known' "
            f"WHEN {c} < 49152 THEN 'registered' ELSE 'dynamic' END")


FLOW_DERIVED_FEATURES_SQL = "WITH " + FLOW_BASE_CTE + f"""
SELECT session_id, pkt_count / greatest(byte_count, 1) AS pkt_per_byte, ln(1 + byte_rate) AS byte_per_sec_log,
  ln(1 + pkt_rate) AS pkt_per_sec_log, ln(1 + duration) AS duration_log,
  {_port_class_sql('src_port')} AS port_class_src, {_port_class_sql('dst_port')} AS port_class_dst,
  CASE WHEN proto IS NULL THEN 'Unknown' WHEN proto = 6 THEN 'TCP' WHEN proto = 17 THEN 'UDP'
       WHEN proto = 1 THEN 'ICMP' WHEN proto = 58 THEN 'ICMPv6' ELSE CAST(proto AS VARCHAR) END AS proto_name,
  CASE WHEN dst_port IN (1883, 8883, 5683, 5684) THEN 1 ELSE 0 END AS is_iot_proto,
  CAST(pkt_count <= 3 AND duration < 1 AS INTEGER) AS scan_indicator,
  CAST(pkt_rate > 1000 AS INTEGER) AS flood_indicator,
  CAST(byte_count > 1000000 AND duration < 60 AS INTEGER) AS exfil_indicator
FROM flow_rates"""


def flow_direction_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: forward/backward packets and bytes relative to the first packet, and ratios."""
    return flows.direction_counters(sessions(spark, data_dir)).select(
        "session_id", "packets_fwd", "packets_bwd", "bytes_fwd", "bytes_bwd",
        "bytes_ratio", "packets_ratio")


FLOW_DIRECTION_COUNTERS_SQL = "WITH " + SESSIONS_CTE + """,
firsts AS (SELECT session_id, ip_src AS f_ip, src_port AS f_port FROM sess WHERE is_start),
d AS (SELECT s.session_id, s.frame_len,
        (s.ip_src IS NOT DISTINCT FROM f.f_ip AND s.src_port IS NOT DISTINCT FROM f.f_port) AS fwd
      FROM sess s JOIN firsts f USING (session_id)),
c AS (SELECT session_id,
  CAST(count(*) FILTER (WHERE fwd) AS BIGINT) AS packets_fwd, CAST(count(*) FILTER (WHERE NOT fwd) AS BIGINT) AS packets_bwd,
  CAST(coalesce(sum(frame_len) FILTER (WHERE fwd), 0) AS BIGINT) AS bytes_fwd,
  CAST(coalesce(sum(frame_len) FILTER (WHERE NOT fwd), 0) AS BIGINT) AS bytes_bwd FROM d GROUP BY session_id)
SELECT *, bytes_fwd / (bytes_bwd + 1) AS bytes_ratio, packets_fwd / (packets_bwd + 1) AS packets_ratio FROM c"""


def flow_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: the first packet's capture file, its attack class and attack flag."""
    return (_flow_aggregates(spark, data_dir).select("session_id", "source_file")
            .withColumn("label", label_from_name("source_file"))
            .withColumn("is_attack", attack_flag(F.col("label"))))


FLOW_LABELS_SQL = "WITH " + SESSIONS_CTE + f""",
f AS (SELECT session_id, max(source_file) FILTER (WHERE is_start) AS source_file FROM sess GROUP BY session_id)
SELECT session_id, source_file, {LABEL_CASE.format(c='source_file')} AS label,
  CASE WHEN {LABEL_CASE.format(c='source_file')} = 'Normal' THEN 0 ELSE 1 END AS is_attack FROM f"""


def flow_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: whether cleaning keeps it, and the first reason if not. Dropped sessions are stored apart."""
    judged = cut_lineage(cleaning.validity(_flow_aggregates(spark, data_dir)))
    judged.where(~F.col("kept")).write.parquet(run_dir(spark, "flow_validity") + "/rejected")
    return judged.select("session_id", "kept", "reason")


def flow_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flows cleaning drops, with their reason (for review, apart from the kept data)."""
    return cleaning.validity(_flows(spark, data_dir)).where(~F.col("kept"))


FLOW_VALIDITY_SQL = "WITH " + FLOW_BASE_CTE + """,
r AS (SELECT session_id, CASE WHEN flow_start IS NULL THEN 'no_start'
   WHEN src_ip IS NULL OR dst_ip IS NULL THEN 'no_ip'
   WHEN duration IS NULL OR duration < 0 THEN 'bad_duration' END AS reason FROM flow_base)
SELECT session_id, reason IS NULL AS kept, reason FROM r"""


def suspicious_flow_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that look like scans, floods or exfiltration, among those cleaning keeps."""
    f = _flows(spark, data_dir)
    return (cleaning.drop_incomplete(f).where(flows.is_suspicious())
            .select("session_id", "src_ip", "pkt_count", "byte_count", "duration",
                    "scan_indicator", "flood_indicator", "exfil_indicator"))


SUSPICIOUS_FLOW_SLICE_SQL = "WITH " + FLOW_BASE_CTE + """,
i AS (SELECT *, CAST(pkt_count <= 3 AND duration < 1 AS INTEGER) AS scan_indicator,
  CAST(pkt_rate > 1000 AS INTEGER) AS flood_indicator,
  CAST(byte_count > 1000000 AND duration < 60 AS INTEGER) AS exfil_indicator FROM flow_rates)
SELECT session_id, src_ip, pkt_count, byte_count, duration, scan_indicator, flood_indicator, exfil_indicator
FROM i WHERE flow_start IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL AND duration >= 0
  AND (scan_indicator = 1 OR flood_indicator = 1 OR exfil_indicator = 1)"""
