"""Write frames to capture files, one per value of a column."""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforge.session import cut_lineage, ship_package
from flowforge.sources.captures import storage

SNAPSHOT_LENGTH = 262_144
# Little-endian pcap 2.4 with microseconds, no time zone or accuracy, Ethernet frames.
FILE_HEADER = struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, SNAPSHOT_LENGTH, 1)
WRITE_BYTES = 4 << 20


class _CaptureFile:
    """A capture file that is written in one go; it gets its name when it is whole, so a lost task leaves none cut short."""

    def __init__(self, folder: str, name: str):
        self.name = name
        self.store, base = storage(folder)
        self.store.create_dir(base, recursive=True)
        self.target, self.part = f"{base}/{name}.pcap", f"{base}/_{name}-{uuid.uuid4().hex}"
        self.out = self.store.open_output_stream(self.part, buffer_size=WRITE_BYTES)
        self.digest, self.frames, self.length = hashlib.md5(usedforsecurity=False), 0, 0
        self._write(FILE_HEADER)

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.digest.update(data)
        self.length += len(data)

    def add(self, ts_us: int, frame_len: int, data: bytes) -> None:
        seconds, rest = divmod(ts_us, 1_000_000)
        self._write(struct.pack("<IIII", seconds & 0xFFFFFFFF, rest, len(data), frame_len) + data)
        self.frames += 1

    def close(self) -> tuple:
        self.out.close()
        self.store.move(self.part, self.target)
        return self.name, self.frames, self.length, self.digest.hexdigest()


def write_captures(frames: DataFrame, key: str, folder: str) -> DataFrame:
    """One file ``<key>.pcap`` in ``folder`` per value of ``key``; returns ``key, frames, length, digest`` (MD5) per file.

    ``frames`` has ``ts_us``, ``frame_len`` (original length), ``frame`` (captured bytes of an Ethernet frame), ``path`` and
    ``pkt_seq``, and is written in the order of time, path and position. Spark sorts the frames, spilling to disk
    where needed, and a file's task streams them from there, so a file may have any size.
    """
    spark = frames.sparkSession
    ship_package(spark)
    names = pa.schema([(key, pa.string()), ("frames", pa.int64()), ("length", pa.int64()), ("digest", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for name, ts_us, frame_len, data in zip(*[c.to_pylist() for c in batch.columns]):
                if current is None or current.name != name:
                    if current is not None:
                        done.append(current.close())
                    current = _CaptureFile(folder, name)
                current.add(ts_us, frame_len, data)
        if current is not None:
            done.append(current.close())
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), names)], schema=names)

    ordered = (frames.where(F.col(key).isNotNull()).repartition(key).sortWithinPartitions(key, "ts_us", "path", "pkt_seq")
               .select(key, "ts_us", "frame_len", "frame"))
    # Stored, so that using the result does not write the files again.
    return cut_lineage(ordered.mapInArrow(run, f"`{key}` string, frames bigint, length bigint, digest string"))
