"""Capture files (pcap, pcapng) -> typed packets, in parallel over files.

Input is a file listing, with the files' bytes as ``spark.read.format("binaryFile")``
returns them (``path``, ``content``) or with paths alone, from ``list_capture_files``.
A first pass reads only record headers and cuts every file into pieces of whole
records; the pieces are spread over all tasks, which emit raw frames in Arrow batches
of bounded size. Files known by path are read piece by piece, so they may have any
size. Header fields are then decoded with column expressions
(``functions.packet_bytes``). The same pass tells which files are empty, truncated
or unreadable; they are reported apart from the data.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from dataclasses import asdict
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowforge.functions.packet_bytes import decode_headers, with_dns_name
from flowforge.functions.parse import base_name, percent_decode
from flowforge.session import cut_lineage, ship_package
from flowforge.sources import capture_format
from flowforge.sources.packet_export import PACKET_COLUMNS

CAPTURE_EXTENSIONS = ("pcap", "pcapng", "cap")
CAPTURE_PATTERN = r"\.(pcap|pcapng|cap)$"
# Bytes of a file that one task decodes at a time.
PIECE_BYTES = 32 << 20
# Frames and bytes per Arrow batch handed back to Spark (bounds task memory).
FRAMES_PER_BATCH = 8192
BYTES_PER_BATCH = 8 << 20

# A piece has a start; the last row of each file has none but tells the file's health.
PIECE_SCHEMA = ("path string, start bigint, end bigint, context string, content binary, "
                "format string, n_frames bigint, status string")
FRAME_SCHEMA = ("path string, pkt_seq bigint, ts_us bigint, frame_len int, link_type int, frame binary, "
                "format string, n_frames bigint, status string")
HEALTH_COLUMNS = ("format", "n_frames", "status")
# Columns with the bytes of a frame, and its link type; only few jobs need them.
RAW_COLUMNS = ("frame", "link_type", "tcp_payload")

_PIECE_ARROW = pa.schema([("path", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("context", pa.string()),
                          ("content", pa.binary()), ("format", pa.string()), ("n_frames", pa.int64()),
                          ("status", pa.string())])
_FRAME_ARROW = pa.schema([("path", pa.string()), ("pkt_seq", pa.int64()), ("ts_us", pa.int64()),
                          ("frame_len", pa.int32()), ("link_type", pa.int32()), ("frame", pa.binary()),
                          ("format", pa.string()), ("n_frames", pa.int64()), ("status", pa.string())])


def read_capture_files(spark: SparkSession, root: str) -> DataFrame:
    """All files under ``root``, recursively, with their bytes (the listing form the jobs read)."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)


def list_capture_files(spark: SparkSession, root: str) -> DataFrame:
    """Capture files under ``root``, recursively, by path and without their bytes: for files of any size."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", f"*.{{{','.join(CAPTURE_EXTENSIONS)}}}").load(root)
            .select("path", "modificationTime", "length"))


def capture_listing(files: DataFrame) -> DataFrame:
    """Capture files to decode: path ends in .pcap, .pcapng or .cap (case-sensitive).

    Adds ``file_name`` (last path segment, percent-decoded, ``+`` kept) and
    ``ext``. Empty files are kept; they simply hold no frames.
    """
    name = percent_decode(base_name("path"))
    return (files.where(F.col("path").rlike(CAPTURE_PATTERN))
            .withColumn("file_name", name)
            .withColumn("ext", F.regexp_extract(name, r"\.([^.]*)$", 1)))


def require_files(listing: DataFrame) -> DataFrame:
    if listing.select("path").isEmpty():
        raise FileNotFoundError("no capture files (.pcap, .pcapng, .cap) found")
    return listing


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path as Spark names it, and the path there; Hadoop's name for S3 is understood too."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _opened(path: str) -> io.BufferedReader:
    store, name = storage(path)
    return io.BufferedReader(store.open_input_file(name), 1 << 20)


def _cut_udf(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content") if "content" in batch.schema.names else None
            for i, path in enumerate(batch.column("path").to_pylist()):
                source = _opened(path) if contents is None else contents[i].as_buffer() or b""
                pieces, summary = capture_format.cut(source, size)
                for piece in pieces:
                    data = None if contents is None else memoryview(source)[piece.start:piece.end]
                    row = (path, piece.start, piece.end, json.dumps(asdict(piece.context)), data, None, None, None)
                    yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _PIECE_ARROW)], schema=_PIECE_ARROW)
                row = (path, None, None, None, None, summary.format, summary.n_frames, summary.status)
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _PIECE_ARROW)], schema=_PIECE_ARROW)
    return run


def _frames_udf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0

    def flush() -> pa.RecordBatch:
        columns = [pa.array(values, f.type) for values, f in zip(zip(*rows), _FRAME_ARROW)]
        return pa.RecordBatch.from_arrays(columns, schema=_FRAME_ARROW)

    for batch in batches:
        for i in range(batch.num_rows):
            path, start, end, context, _, *health = [batch.column(c)[i].as_py() if c != 4 else None
                                                     for c in range(batch.num_columns)]
            if start is None:
                rows.append((path, None, None, None, None, None, *health))
                continue
            data = batch.column(4)[i].as_buffer()
            if data is None:
                with _opened(path) as source:
                    source.seek(start)
                    data = source.read(end - start)
            for fr in capture_format.piece_frames(data, capture_format.Context(**json.loads(context))):
                rows.append((path, fr.seq, fr.ts_us, fr.orig_len, fr.link_type, fr.data, None, None, None))
                size += len(fr.data)
                if len(rows) >= FRAMES_PER_BATCH or size >= BYTES_PER_BATCH:
                    yield flush()
                    rows, size = [], 0
    if rows:
        yield flush()


def capture_pieces(listing: DataFrame, size: int = PIECE_BYTES) -> DataFrame:
    """Every listed file cut into pieces of about ``size`` bytes, and one row with its health."""
    ship_package(listing.sparkSession)
    columns = [c for c in ("path", "content") if c in listing.columns]
    return listing.select(*columns).mapInArrow(_cut_udf(size), PIECE_SCHEMA)


def raw_frames(listing: DataFrame, size: int = PIECE_BYTES) -> DataFrame:
    """One row per complete record: ``path, pkt_seq, ts_us, frame_len, link_type, frame``.

    One more row per file has no ``pkt_seq`` but ``format``, ``n_frames`` and ``status``.
    """
    return capture_pieces(listing, size).repartition("path", "start").mapInArrow(_frames_udf, FRAME_SCHEMA)


def capture_health(frames: DataFrame) -> DataFrame:
    """Per capture file: format, complete records, and status (ok, empty, unreadable, truncated).

    Takes pieces, raw frames or decoded frames, whichever a job has.
    """
    return frames.where(F.col("status").isNotNull()).select("path", *HEALTH_COLUMNS)


def decoded_frames(listing: DataFrame, dns_names: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw frames with decoded header fields and ``source_file`` (the decoded base name).

    With ``dns_names=False`` the DNS payload stays as ``dns_message`` bytes for
    ``with_dns_name`` to decode later. ``keep`` names the ``RAW_COLUMNS`` to keep. The rows with the files' health stay, for
    ``capture_health`` and ``only_frames`` to tell apart.
    """
    frames = raw_frames(listing)
    decoded = (decode_headers(frames)
               .withColumn("source_file", percent_decode(base_name("path")))
               .drop(*[c for c in RAW_COLUMNS if c not in keep]))
    return with_dns_name(decoded) if dns_names else decoded


def only_frames(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status").isNull()).drop(*HEALTH_COLUMNS)


def ack_round_trips(decoded: DataFrame) -> DataFrame:
    """Per counted TCP acknowledgement: the segment it first acknowledges and the round trip.

    A segment (payload, SYN or FIN) expects the ack number (seq + payload + SYN +
    FIN) mod 2^32 from the opposite direction. Segments and acknowledgements are
    put side by side per (file, direction, expected number) and ordered by
    (time, position): an acknowledgement counts when the event just before it is
    a segment, which is then the one it acknowledges. A one-way transfer repeats
    one number in all its frames, so each second is ordered on its own first.
    """
    tcp = decoded.where(F.col("tcp_flags").isNotNull() & F.col("ip_src").isNotNull()
                        & F.col("ts_us").isNotNull())
    syn = (F.col("tcp_flags").bitwiseAND(F.lit(0x02)) > 0).cast("bigint")
    fin = (F.col("tcp_flags").bitwiseAND(F.lit(0x01)) > 0).cast("bigint")
    seg = (tcp.where((F.col("tcp_payload_len") > 0) | (syn > 0) | (fin > 0))
           .select("path", "source_file", F.col("ip_src").alias("a_ip"), F.col("ip_dst").alias("b_ip"),
                   F.col("src_port").alias("a_port"), F.col("dst_port").alias("b_port"),
                   F.pmod(F.col("tcp_seq") + F.col("tcp_payload_len") + syn + fin, F.lit(2 ** 32)).alias("num"),
                   "ts_us", "pkt_seq", F.lit(True).alias("is_seg")))
    ack = (tcp.where(F.col("tcp_flags").bitwiseAND(F.lit(0x10)) > 0)
           .select("path", "source_file", F.col("ip_dst").alias("a_ip"), F.col("ip_src").alias("b_ip"),
                   F.col("dst_port").alias("a_port"), F.col("src_port").alias("b_port"),
                   F.col("tcp_ack").alias("num"), "ts_us", "pkt_seq", F.lit(False).alias("is_seg")))
    key = ["path", "a_ip", "b_ip", "a_port", "b_port", "num"]
    order = ["ts_us", "pkt_seq", F.desc("is_seg")]
    event = F.struct("is_seg", "ts_us", "pkt_seq")
    second = Window.partitionBy(*key, "second").orderBy(*order)
    events = (seg.unionByName(ack).withColumn("second", F.floor(F.col("ts_us") / 1_000_000))
              .withColumn("before", F.lag(event).over(second))
              .withColumn("is_last", F.lead("is_seg").over(second).isNull()))
    # The first event of a second follows the last one of an earlier second; both are kept for this.
    kept = events.where(F.col("before").isNull() | F.col("is_last") | (F.col("before.is_seg") & ~F.col("is_seg")))
    earlier = F.lag(event).over(Window.partitionBy(*key).orderBy(*order))
    counted = (kept.withColumn("before", F.coalesce("before", earlier))
               .where(F.col("before.is_seg") & ~F.col("is_seg")))
    return counted.select("path", "source_file", "pkt_seq",
                          F.col("before.pkt_seq").alias("acked_seq"),
                          ((F.col("ts_us") - F.col("before.ts_us")) / F.lit(1e6)).alias("ack_rtt"))


def decode_once(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The decoded frames of all files, and the files' health, from one pass over the files.

    The frames are checkpointed, so that nothing built on them decodes the files again.
    """
    decoded = cut_lineage(decoded_frames(listing, dns_names=False))
    return with_dns_name(only_frames(decoded)), capture_health(decoded)


def packets_from_frames(decoded: DataFrame, with_ack_rtt: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed packets (the packet table's 17 fields + source_file, pkt_seq) from decoded frames.

    ``keep=("path",)`` adds the file's path, which tells files of one name in different folders apart.
    """
    if with_ack_rtt:
        rtt = ack_round_trips(decoded).select("path", "pkt_seq", F.col("ack_rtt").alias("tcp_analysis_ack_rtt"))
        decoded = decoded.join(rtt, ["path", "pkt_seq"], "left")
    else:
        decoded = decoded.withColumn("tcp_analysis_ack_rtt", F.lit(None).cast("double"))
    return decoded.select(*keep, *PACKET_COLUMNS)


def packets_from_captures(listing: DataFrame, with_ack_rtt: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed packets of all listed files."""
    return packets_from_frames(decode_once(listing)[0], with_ack_rtt, keep)
