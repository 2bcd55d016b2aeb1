"""Jobs over capture files (``capture_files``: path, modificationTime, length, content)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.functions.packet_bytes import LINK_ETHERNET, with_dns_name
from flowforge.operators import cleaning, flows as flow_ops
from flowforge.operators.scaling import MINMAX
from flowforge.plans.etl import feature_job, packet_flow_table
from flowforge.session import cut_lineage, run_dir, state_dir
from flowforge.sources import capture_export, captures, incremental, tcp_streams
from flowforge.sources.tables import read_table, table_path


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return captures.capture_listing(read_table(spark, data_dir, "capture_files"))


def capture_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture files to decode (by case-sensitive extension), with decoded name and extension."""
    listing = captures.require_files(_listing(spark, data_dir))
    return listing.select("path", "file_name", "ext", "length")


def capture_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture file: format, complete records and status, apart from the packet data."""
    return captures.capture_health(captures.capture_pieces(_listing(spark, data_dir)))


def capture_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed packets decoded from capture bytes, in parallel over pieces of files.

    The health of every file (empty, truncated, unreadable) is written next to
    the packets under the run folder, apart from the data.
    """
    listing = captures.require_files(_listing(spark, data_dir))
    frames, health = captures.decode_once(listing)
    health.where(F.col("status") != "ok").write.parquet(f"{run_dir(spark, 'capture_packets')}/bad_files")
    return captures.packets_from_frames(frames)


def capture_flow_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session over all capture files: forward and backward packets and bytes, and their ratios."""
    packets = captures.packets_from_captures(_listing(spark, data_dir), with_ack_rtt=False, keep=("path",))
    sessions = flow_ops.packet_sessions(packets, order=("source_file", "pkt_seq", "path"))
    return flow_ops.direction_counters(sessions)


def export_suspects(spark: SparkSession, listing: DataFrame, out_dir: str) -> DataFrame:
    """Write all frames of suspicious sessions, both directions, to one capture file per address that opened them.

    Returns ``src_ip, sessions, frames, length, digest`` per file. The frames are decoded once and stored by column, so that
    finding the sessions doesn't read their bytes. Only Ethernet frames take part, since a file has one link type.
    """
    decoded = captures.only_frames(captures.decoded_frames(listing, dns_names=False, keep=("frame", "link_type")))
    decoded.where(F.col("link_type") == LINK_ETHERNET).write.parquet(f"{out_dir}/frames")
    frames = spark.read.parquet(f"{out_dir}/frames")
    packets = captures.packets_from_frames(with_dns_name(frames), with_ack_rtt=False, keep=("path",))
    sessions = cut_lineage(flow_ops.packet_sessions(packets, order=("source_file", "pkt_seq", "path")))
    flows = flow_ops.derive_flow_features(flow_ops.flow_aggregates(sessions))
    suspects = cut_lineage(cleaning.drop_incomplete(flows).where(flow_ops.is_suspicious()).select("session_id", "src_ip"))
    theirs = sessions.select("path", "pkt_seq", "session_id").join(suspects, "session_id").drop("session_id")
    found = frames.select("path", "pkt_seq", "ts_us", "frame_len", "frame").join(theirs, ["path", "pkt_seq"])
    files = capture_export.write_captures(found, "src_ip", f"{out_dir}/suspects")
    counts = suspects.groupBy("src_ip").agg(F.count(F.lit(1)).alias("sessions"))
    return counts.join(files, "src_ip").select("src_ip", "sessions", "frames", "length", "digest")


def suspect_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious sessions cut out of all captures, one capture file per suspect address for analysts to open."""
    return export_suspects(spark, _listing(spark, data_dir), run_dir(spark, "suspect_captures"))


def http_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HTTP requests in all captures, also those spread over several packets, with target and host."""
    decoded = captures.decoded_frames(_listing(spark, data_dir), dns_names=False, keep=("tcp_payload",))
    return tcp_streams.http_requests(captures.only_frames(decoded))


def tcp_ack_rtt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counted TCP acknowledgement: the segment it first acknowledges and the round trip (s)."""
    decoded = captures.only_frames(captures.decoded_frames(_listing(spark, data_dir), dns_names=False))
    frames = cut_lineage(decoded.select(
        "path", "source_file", "pkt_seq", "ts_us", "ip_src", "ip_dst", "src_port", "dst_port",
        "tcp_flags", "tcp_seq", "tcp_ack", "tcp_payload_len"))
    return captures.ack_round_trips(frames).select("source_file", "pkt_seq", "acked_seq", "ack_rtt")


def capture_features(listing: DataFrame, out_dir: str, label: bool = True, entropy_scope: str = "flow",
                     method: str = MINMAX) -> DataFrame:
    """Listed capture files -> packets -> sessions -> flow features -> clean, scale, write to ``out_dir``; the report.

    ``label`` and ``entropy_scope`` as in ``etl.packet_flow_table``. Files that aren't whole are listed in ``bad_files``.
    """
    frames, health = captures.decode_once(captures.require_files(listing))
    health.where(F.col("status") != "ok").write.parquet(f"{out_dir}/bad_files")
    packets = captures.packets_from_frames(frames)
    if packets.isEmpty():
        raise ValueError("the capture files hold no packets")
    return feature_job(packet_flow_table(packets, label, entropy_scope), out_dir, method)


def capture_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """All captures as a labelled, cleaned and min-max scaled flow table with scaler and report; returns the report."""
    return capture_features(_listing(spark, data_dir), run_dir(spark, "capture_etl"))


def ingest_captures(spark: SparkSession, listing: DataFrame, store: str) -> DataFrame:
    """Decode the listed files not yet stored into the packet store; one row per listed file."""
    def load(new: DataFrame):
        frames, health = captures.decode_once(new)
        packets = captures.packets_from_frames(frames, keep=("path",))
        per_file = (health.join(new.select("path", "file_name"), "path")
                    .select("path", F.col("file_name").alias("source_file"),
                            F.col("n_frames").cast("bigint").alias("n_packets")))
        return packets, per_file

    incremental.load_new_files(spark, store, listing.select("path", "file_name", "content"), "path", load)
    files = incremental.committed(spark, store, "files")
    return listing.select("path").join(files, "path", "inner").select("path", "source_file", "n_packets")


def capture_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart-safe packet store over the capture listing: each file's packets land exactly once."""
    store = state_dir(spark, "capture_ingest", table_path(data_dir, "capture_files"))
    return ingest_captures(spark, _listing(spark, data_dir), store)
