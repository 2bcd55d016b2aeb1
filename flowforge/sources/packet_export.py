"""The packet field export: one text row per frame, as a packet dissector prints it.

``type_packets`` turns it into the typed packet table every flow job reads:

    source_file, pkt_seq, ts_us, ip_src, ip_dst, src_port, dst_port, ip_proto,
    frame_len, ip_ttl, tcp_flags, tcp_window_size_value, tcp_analysis_ack_rtt,
    icmp_type, dns_qry_name, http_request_method, mqtt_msgtype

Typing is a single projection, so Catalyst prunes unread fields down to the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforge.functions.parse import (parse_double, parse_epoch_us, parse_hex, parse_int,
                                       present_text)

# The exported fields, in the dissector's names with "." written as "_".
EXPORT_FIELDS = (
    "frame_time_epoch", "ip_src", "ip_dst", "tcp_srcport", "tcp_dstport", "udp_srcport",
    "udp_dstport", "ip_proto", "frame_len", "ip_ttl", "tcp_flags", "tcp_window_size_value",
    "tcp_analysis_ack_rtt", "icmp_type", "dns_qry_name", "http_request_method", "mqtt_msgtype",
)

INT_FIELDS = ("tcp_srcport", "tcp_dstport", "udp_srcport", "udp_dstport", "ip_proto",
              "frame_len", "ip_ttl", "tcp_window_size_value", "icmp_type", "mqtt_msgtype")
TEXT_FIELDS = ("ip_src", "ip_dst", "dns_qry_name", "http_request_method")

PACKET_COLUMNS = (
    "source_file", "pkt_seq", "ts_us", "ip_src", "ip_dst", "src_port", "dst_port", "ip_proto",
    "frame_len", "ip_ttl", "tcp_flags", "tcp_window_size_value", "tcp_analysis_ack_rtt",
    "icmp_type", "dns_qry_name", "http_request_method", "mqtt_msgtype",
)

PACKET_SCHEMA = (
    "source_file string, pkt_seq bigint, ts_us bigint, ip_src string, ip_dst string, "
    "src_port int, dst_port int, ip_proto int, frame_len int, ip_ttl int, tcp_flags int, "
    "tcp_window_size_value int, tcp_analysis_ack_rtt double, icmp_type int, "
    "dns_qry_name string, http_request_method string, mqtt_msgtype int"
)


def standardize_names(df: DataFrame) -> DataFrame:
    """Dissector names use dots (``ip.src``); tables use underscores (``ip_src``)."""
    return df.toDF(*[c.replace(".", "_") for c in df.columns])


def typed_field(name: str):
    """The typed value of one exported field (NULL for missing or invalid text)."""
    if name == "frame_time_epoch":
        return parse_epoch_us(name)
    if name == "tcp_flags":
        return parse_hex(name)
    if name == "tcp_analysis_ack_rtt":
        return parse_double(name)
    if name in INT_FIELDS:
        return parse_int(name)
    return present_text(name)


def type_packets(export: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed packets from the text export; ports unified (TCP if valid, else UDP). ``keep`` names columns to pass on."""
    df = standardize_names(export)
    tcp_src, tcp_dst = typed_field("tcp_srcport"), typed_field("tcp_dstport")
    udp_src, udp_dst = typed_field("udp_srcport"), typed_field("udp_dstport")
    return df.select(
        *keep,
        F.col("source_file"),
        F.col("pkt_seq").cast("bigint").alias("pkt_seq"),
        typed_field("frame_time_epoch").alias("ts_us"),
        typed_field("ip_src").alias("ip_src"),
        typed_field("ip_dst").alias("ip_dst"),
        F.coalesce(tcp_src, udp_src).alias("src_port"),
        F.coalesce(tcp_dst, udp_dst).alias("dst_port"),
        *[typed_field(c).alias(c) for c in (
            "ip_proto", "frame_len", "ip_ttl", "tcp_flags", "tcp_window_size_value",
            "tcp_analysis_ack_rtt", "icmp_type", "dns_qry_name", "http_request_method",
            "mqtt_msgtype")],
    )


def field_validation(export: DataFrame) -> DataFrame:
    """Per exported field: rows, missing (NULL, empty, ``NA``), invalid text, valid values.

    One pass: a single global aggregate of 3 counters per field, then an unpivot
    of the one-row result.
    """
    df = standardize_names(export)
    aggs = []
    for name in EXPORT_FIELDS:
        raw = F.col(name)
        missing = raw.isNull() | raw.isin("", "NA")
        invalid = ~missing & typed_field(name).isNull()
        aggs += [F.count_if(missing).alias(f"{name}__missing"),
                 F.count_if(invalid).alias(f"{name}__invalid")]
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    stack = ", ".join(f"'{n}', `{n}__missing`, `{n}__invalid`" for n in EXPORT_FIELDS)
    return (wide.selectExpr("n_rows", f"stack({len(EXPORT_FIELDS)}, {stack}) as (field, n_missing, n_invalid)")
            .select("field", F.col("n_rows").cast("bigint").alias("n_rows"),
                    F.col("n_missing").cast("bigint").alias("n_missing"),
                    F.col("n_invalid").cast("bigint").alias("n_invalid"),
                    (F.col("n_rows") - F.col("n_missing") - F.col("n_invalid")).cast("bigint").alias("n_valid")))


def invalid_rows(export: DataFrame) -> DataFrame:
    """Rows with at least one present but invalid field, with the list of bad fields (quarantine)."""
    df = standardize_names(export)
    flags = [F.when(~(F.col(n).isNull() | F.col(n).isin("", "NA")) & typed_field(n).isNull(), F.lit(n))
             for n in EXPORT_FIELDS]
    bad = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return df.withColumn("invalid_fields", bad).where(F.size("invalid_fields") > 0)


def duplicate_frames(export: DataFrame) -> DataFrame:
    """Frames exported more than once: same (source_file, pkt_seq).

    ``identical`` holds when every copy has equal values in every column (NULLs
    equal): one aggregate counts the copies and the distinct row contents.
    """
    cols = [c for c in export.columns if c not in ("source_file", "pkt_seq")]
    return (export.groupBy("source_file", "pkt_seq")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(F.struct(*cols)).alias("_lo"), F.max(F.struct(*cols)).alias("_hi"))
            .where(F.col("copies") > 1)
            .select("source_file", "pkt_seq", F.col("copies").cast("bigint"),
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))
