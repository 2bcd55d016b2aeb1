"""HTTP requests from TCP streams: segments are put in order by sequence number, so a request may be spread over several.

Spark brings each stream together and sorts its segments; a task then reads the sorted segments one after the other
and keeps only the line it is in, so a stream may have any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowforge.session import ship_package

STREAM = ("path", "ip_src", "ip_dst", "src_port", "dst_port")
SYN = 0x02
REQUEST_SCHEMA = ("path string, ts_us bigint, ip_src string, ip_dst string, dst_port int, "
                  "method string, target string, host string")
ROWS_PER_BATCH = 8192

_REQUEST_LINE = re.compile(rb"([A-Z]+) ([!-~]+) HTTP/1\.[01]")
# What a request line, or an empty one, may look like before it is complete.
_BEGUN_LINE = re.compile(rb"(?:[A-Z]*|[A-Z]+ [!-~]*|[A-Z]+ [!-~]+ [HTP/1.0]{0,8})\r?")
_HOST = b"host:"


def placed_segments(decoded: DataFrame) -> DataFrame:
    """TCP segments with data, each with its ``stream`` number and the ``place`` of its first byte, in order within each task.

    ``decoded`` are frames with ``tcp_payload``. A SYN with another sequence number than the one before starts a new stream between
    the same ends. Places follow from the distance to the segment before, so they go on rising when sequence numbers wrap.
    """
    syn = F.col("tcp_flags").bitwiseAND(F.lit(SYN)) > 0
    tcp = (decoded.where(F.col("ip_src").isNotNull() & F.col("tcp_seq").isNotNull() & (syn | (F.length("tcp_payload") > 0)))
           .select(*STREAM, "ts_us", "pkt_seq", "tcp_payload", F.when(syn, F.col("tcp_seq")).alias("syn"),
                   (F.col("tcp_seq") + syn.cast("int")).alias("first"))
           .repartition(*STREAM))
    order = [F.col("ts_us").asc_nulls_first(), "pkt_seq"]
    ends = Window.partitionBy(*STREAM).orderBy(*order)
    last_syn = F.last("syn", ignorenulls=True).over(ends.rowsBetween(Window.unboundedPreceding, -1))
    upto = (Window.unboundedPreceding, Window.currentRow)
    numbered = (tcp.withColumn("opens", (F.col("syn").isNotNull() & ~F.col("syn").eqNullSafe(last_syn)).cast("int"))
                .withColumn("stream", F.sum("opens").over(ends.rowsBetween(*upto))))
    own = Window.partitionBy(*STREAM, "stream").orderBy(*order)
    half = 2 ** 31
    step = F.pmod(F.col("first") - F.lag("first").over(own) + F.lit(half), F.lit(2 * half)) - F.lit(half)
    return (numbered.withColumn("step", F.coalesce(step, F.lit(0))).withColumn("place", F.sum("step").over(own.rowsBetween(*upto)))
            .where(F.length("tcp_payload") > 0)
            .select(*STREAM, "stream", "place", "ts_us", "pkt_seq", "tcp_payload")
            .sortWithinPartitions(*STREAM, "stream", "place", *order))


def in_order(segments: Iterable[tuple]) -> Iterator[tuple | None]:
    """A stream's bytes as ``(data, ts_us)`` pieces from ``(place, ts_us, pkt_seq, data)`` sorted by place; None stands for a gap.

    Of bytes sent more than once, the earliest copy counts.
    """
    waiting: list[tuple] = []  # pieces (sent, data) side by side, of which later segments may hold earlier copies
    at = end = None
    for place, ts_us, pkt_seq, data in segments:
        sent = (ts_us is not None, ts_us or 0, pkt_seq, ts_us)
        rest = []
        for other, piece in waiting:
            done = min(max(place - at, 0), len(piece))
            if done:
                yield piece[:done], other[3]
            if done < len(piece):
                rest.append((other, piece[done:]))
            at += done
        if end is not None and place > end:
            yield None
        waiting, at, used = [], place, 0
        for other, piece in rest:
            both = min(len(piece), max(len(data) - used, 0))
            if both and sent < other:
                waiting.append((sent, data[used:used + both]))
                if both < len(piece):
                    waiting.append((other, piece[both:]))
            else:
                waiting.append((other, piece))
            used += len(piece)
        if used < len(data):
            waiting.append((sent, data[used:]))
        end = place + len(data) if end is None else max(end, place + len(data))
    for other, piece in waiting:
        yield piece, other[3]


def requests(pieces: Iterable[tuple | None]) -> Iterator[tuple]:
    """``(ts_us, method, target, host)`` of each request in a stream's pieces.

    The host is that of the first Host header before the next empty line, and missing if there is none or a gap comes first.
    """
    line, since, skipped = b"", None, False
    waiting: list[tuple] = []  # requests whose headers have not ended
    for piece in chain(pieces, [None]):
        if piece is None:
            yield from ((*r, None) for r in waiting)
            line, skipped, waiting = b"", False, []
            continue
        data, ts_us = piece
        if not line:
            since = ts_us
        *lines, line = (line + data).split(b"\r\n")
        for text in lines:
            found = None if skipped else _REQUEST_LINE.fullmatch(text)
            if found:
                waiting.append((since, found[1].decode("ascii"), found[2].decode("ascii")))
            elif waiting and not skipped and (not text or text[:5].lower() == _HOST):
                host = text[5:].strip(b" \t").decode("latin-1") if text else None
                yield from ((*r, host) for r in waiting)
                waiting = []
            since, skipped = ts_us, False
        if not skipped:
            skipped = not (_BEGUN_LINE.fullmatch(line) or (waiting and _HOST.startswith(line[:5].lower())))
        if skipped:  # only the end of this line is of interest
            line = line[-1:] if line.endswith(b"\r") else b""


def _requests_udf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "ts_us", "ip_src", "ip_dst", "dst_port", "method", "target", "host"]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.string(), pa.string(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    segments = chain.from_iterable(zip(*[c.to_pylist() for c in batch.columns]) for batch in batches)
    rows = []
    for (path, ip_src, ip_dst, _, dst_port, _), own in groupby(segments, key=lambda s: s[:6]):
        for ts_us, method, target, host in requests(in_order((s[6:] for s in own))):
            rows.append((path, ts_us, ip_src, ip_dst, dst_port, method, target, host))
            if len(rows) >= ROWS_PER_BATCH:
                yield batch_of(rows)
                rows = []
    if rows:
        yield batch_of(rows)


def http_requests(decoded: DataFrame) -> DataFrame:
    """One row per HTTP/1 request in the decoded frames (with ``tcp_payload``) of any number of capture files."""
    ship_package(decoded.sparkSession)
    return placed_segments(decoded).mapInArrow(_requests_udf, REQUEST_SCHEMA)
