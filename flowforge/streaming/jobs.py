"""Streaming versions of the host-window, alert, session and scaling jobs.

Each job reads its table as a stream, writes the sums of every micro-batch by
event-time minute, and resumes from its checkpoint after a restart. Rows count
whenever they arrive. The returned DataFrame is the final result read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowforge.functions.flow import flow_key
from flowforge.functions.parse import blank_to_null
from flowforge.operators import scaling
from flowforge.session import cut_lineage, list_names, state_dir
from flowforge.sources.packet_export import type_packets
from flowforge.sources.tables import read_table, table_path
from flowforge.streaming.upsert import PartialSums, run_partial_sums, table_stream

MINUTE = 60
SESSION_GAP_US = 120 * 1_000_000


def _minute_start(seconds: Column) -> Column:
    """Epoch-aligned minute start as a timestamp (the event-time key of the state)."""
    return F.timestamp_seconds(F.floor(seconds / F.lit(MINUTE)) * F.lit(MINUTE))


def _dirs(spark: SparkSession, job: str, data_dir: str, table: str) -> tuple[str, str]:
    base = state_dir(spark, job, table_path(data_dir, table))
    return f"{base}/sink", f"{base}/checkpoint"


def host_window_updates(conns: DataFrame) -> DataFrame:
    """Per (ip_src, minute, ip_dst): connections and forward bytes."""
    return (conns.where(F.col("ip_src").isNotNull())
            .withColumn("ev", _minute_start(F.col("timestamp")))
            .groupBy("ip_src", "ev", "ip_dst")
            .agg(F.count(F.lit(1)).alias("conns"), F.sum("bytes_fwd").alias("bytes_fwd")))


def stream_host_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and 60 s window over the streamed connection log: connections, destinations, bytes."""
    sink, ckpt = _dirs(spark, "stream_host_windows", data_dir, "conn_log")
    sums = PartialSums(sink, ["ip_src", "ev", "ip_dst"], {"conns": F.sum, "bytes_fwd": F.sum},
                       "ip_src string, ev timestamp, ip_dst string, conns bigint, bytes_fwd bigint")
    rows = run_partial_sums(table_stream(spark, data_dir, "conn_log"), host_window_updates, sums, ckpt)
    return (rows.groupBy("ip_src", F.unix_seconds("ev").alias("window_start"))
            .agg(F.sum("conns").cast("bigint").alias("conn_count"),
                 F.count_distinct("ip_dst").cast("bigint").alias("unique_dst"),
                 F.coalesce(F.sum("bytes_fwd"), F.lit(0)).cast("bigint").alias("bytes_fwd")))


def stream_port_scan_alerts(spark: SparkSession, data_dir: str, min_ports: int = 5) -> DataFrame:
    """Port-scan alerts over the streamed connection log: sources reaching many ports in a minute."""
    sink, ckpt = _dirs(spark, "stream_port_scan_alerts", data_dir, "conn_log")

    def ports(conns: DataFrame) -> DataFrame:
        return (conns.where(F.col("ip_src").isNotNull())
                .withColumn("ev", _minute_start(F.col("timestamp")))
                .groupBy("ip_src", "ev", "tcp_dstport", "ip_dst")
                .agg(F.count(F.lit(1)).alias("conns")))

    sums = PartialSums(sink, ["ip_src", "ev", "tcp_dstport", "ip_dst"], {"conns": F.sum},
                       "ip_src string, ev timestamp, tcp_dstport int, ip_dst string, conns bigint")
    rows = run_partial_sums(table_stream(spark, data_dir, "conn_log"), ports, sums, ckpt)
    return (rows.groupBy("ip_src", (F.unix_seconds("ev") / MINUTE).cast("bigint").alias("window"))
            .agg(F.count_distinct("tcp_dstport").cast("bigint").alias("distinct_ports"),
                 F.count_distinct("ip_dst").cast("bigint").alias("distinct_dsts"),
                 F.sum("conns").cast("bigint").alias("conns"))
            .where(F.col("distinct_ports") >= min_ports))


def stream_ddos_alerts(spark: SparkSession, data_dir: str, min_sources: int = 5,
                       min_packets: int = 50) -> DataFrame:
    """Per-minute DDoS alerts over streamed flow records: many sources and packets to one destination."""
    sink, ckpt = _dirs(spark, "stream_ddos_alerts", data_dir, "flow_records")

    def senders(records: DataFrame) -> DataFrame:
        return (records.where(F.col("daddr").isNotNull() & F.col("stime").isNotNull())
                .withColumn("ev", _minute_start(F.col("stime")))
                .withColumn("src", blank_to_null("saddr"))
                .groupBy("daddr", "ev", "src")
                .agg(F.count(F.lit(1)).alias("flows"), F.sum("pkts").alias("pkts")))

    sums = PartialSums(sink, ["daddr", "ev", "src"], {"flows": F.sum, "pkts": F.sum},
                       "daddr string, ev timestamp, src string, flows bigint, pkts bigint")
    rows = run_partial_sums(table_stream(spark, data_dir, "flow_records"), senders, sums, ckpt)
    return (rows.groupBy("daddr", (F.unix_seconds("ev") / MINUTE).cast("bigint").alias("minute"))
            .agg(F.count_distinct("src").cast("bigint").alias("sources"),
                 F.sum("pkts").cast("bigint").alias("pkts"), F.sum("flows").cast("bigint").alias("flows"))
            .where((F.col("sources") >= min_sources) & (F.col("pkts") >= min_packets)))


def packet_minute_updates(packets: DataFrame) -> DataFrame:
    """Per (flow key, minute): first and last time, packets, bytes.

    Two packets of one key within one minute are less than the 120 s timeout
    apart, so every minute bucket lies inside a single session.
    """
    return (packets.where(F.col("ts_us").isNotNull())
            .withColumn("flow_id", flow_key("ip_src", "ip_dst", "src_port", "dst_port", "ip_proto"))
            .withColumn("ev", _minute_start(F.floor(F.col("ts_us") / F.lit(1_000_000))))
            .groupBy("flow_id", "ev")
            .agg(F.min("ts_us").alias("first_us"), F.max("ts_us").alias("last_us"),
                 F.count(F.lit(1)).alias("pkts"), F.sum("frame_len").alias("bytes")))


def stitch_sessions(buckets: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Join per-minute buckets of a key into idle-timeout sessions (a gap of exactly the timeout joins)."""
    w = Window.partitionBy("flow_id").orderBy("ev")
    starts = F.when((F.col("first_us") - F.lag("last_us").over(w)) <= gap_us, 0).otherwise(1)
    numbered = (buckets.withColumn("_start", starts)
                .withColumn("_session", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("flow_id", "_session")
            .agg(F.min("first_us").alias("session_start"), F.max("last_us").alias("session_end"),
                 F.sum("pkts").cast("bigint").alias("pkt_count"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("byte_count"))
            .drop("_session"))


def append_closed(sessions: DataFrame, path: str, gap_us: int = SESSION_GAP_US) -> None:
    """Append the sessions that ended longer than the timeout before the newest one to the table at ``path``.

    A session is appended once, also when a stopped run is repeated. If a late packet
    changes a stored session, its new form is appended too; of forms that overlap the one with most packets holds.
    """
    spark = sessions.sparkSession
    newest = sessions.agg(F.max("session_end")).first()[0]
    closed = sessions.where(F.col("session_end") < F.lit(newest) - gap_us)
    if any(name.endswith(".parquet") for name in list_names(spark, path)):
        closed = closed.subtract(spark.read.schema(sessions.schema).parquet(path))
    closed.write.mode("append").parquet(path)


def stream_packet_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the streamed packet export (any order and batching), 120 s idle timeout.

    Closed sessions are also appended to the table ``closed_sessions`` in the job's folder.
    """
    sink, ckpt = _dirs(spark, "stream_packet_sessions", data_dir, "packet_fields")
    packets = type_packets(table_stream(spark, data_dir, "packet_fields"))
    sums = PartialSums(sink, ["flow_id", "ev"], {"first_us": F.min, "last_us": F.max, "pkts": F.sum, "bytes": F.sum},
                       "flow_id string, ev timestamp, first_us bigint, last_us bigint, pkts bigint, bytes bigint")
    buckets = run_partial_sums(packets, packet_minute_updates, sums, ckpt)
    sessions = cut_lineage(stitch_sessions(buckets))
    append_closed(sessions, f"{state_dir(spark, 'stream_packet_sessions', table_path(data_dir, 'packet_fields'))}/closed_sessions")
    return sessions


def scale_stream(flows: DataFrame, scaler_rows: list) -> DataFrame:
    """Stateless scaling of arriving flows with a saved scaler (literal expressions)."""
    exprs = scaling.scale_expressions(flows, scaler_rows)
    return flows.select("session_id", *[e.alias(c) for c, e in exprs.items()])


def stream_flow_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale flows arriving as a stream with the saved scaler; exactly-once Parquet file sink."""
    base = state_dir(spark, "stream_flow_scaling", table_path(data_dir, "flow_batch"))
    scaler_rows = read_table(spark, data_dir, "scaler_params").collect()
    scaled = scale_stream(table_stream(spark, data_dir, "flow_batch"), scaler_rows)
    query = (scaled.writeStream.format("parquet").option("path", f"{base}/sink")
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    cols = [c for c in ("pkt_count", "byte_count", "duration") if c in scaled.columns]
    return spark.read.parquet(f"{base}/sink").select("session_id", *cols)
