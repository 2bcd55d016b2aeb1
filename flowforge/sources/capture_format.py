"""Walk the records of a pcap or pcapng capture (record boundaries only).

This is the one piece of per-file Python in the capture path: it reads record
headers in order and hands out each frame's timestamp, original length, link type
and captured bytes. Protocol fields are decoded later with Spark column expressions
(``functions.packet_bytes``). A file can be cut into pieces at record ends; a piece
carries what the records before it declared, so that it can be read on its own.

Formats follow the published specifications: classic pcap in either byte
order with microsecond or nanosecond magic, and pcapng (section header,
interface description, enhanced, simple and obsolete packet blocks).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field

# Classic pcap magic numbers as they appear in the first four bytes:
# (byte order, nanosecond timestamps).
PCAP_MAGIC = {
    b"\xd4\xc3\xb2\xa1": ("<", False),
    b"\xa1\xb2\xc3\xd4": (">", False),
    b"\x4d\x3c\xb2\xa1": ("<", True),
    b"\xa1\xb2\x3c\x4d": (">", True),
}
PCAPNG_SHB = b"\x0a\x0d\x0d\x0a"
PCAPNG_BYTE_ORDER_MAGIC = 0x1A2B3C4D
# pcapng block types.
BLOCK_IDB, BLOCK_OPB, BLOCK_SPB, BLOCK_EPB = 0x00000001, 0x00000002, 0x00000003, 0x00000006
OPTION_IF_TSRESOL = 9

STATUS_OK, STATUS_EMPTY, STATUS_UNREADABLE, STATUS_TRUNCATED = "ok", "empty", "unreadable", "truncated"


@dataclass
class Frame:
    seq: int
    ts_us: int | None
    orig_len: int
    link_type: int
    data: bytes


@dataclass
class Summary:
    format: str
    status: str
    n_frames: int


@dataclass
class Context:
    """What records need to know from the bytes before them."""
    format: str
    order: str = "<"
    divisor: int = 1  # pcap: time units in a microsecond
    link_type: int = 1  # pcap
    interfaces: list[tuple[int, int, int]] = field(default_factory=list)  # pcapng: link type, snap length, units per second
    seq: int = 0


@dataclass
class Piece:
    start: int
    end: int
    context: Context


class ByteReader:
    """Sequential reads from an in-memory buffer or a seekable binary file."""

    def __init__(self, source):
        self.position = 0
        if hasattr(source, "read"):
            self._buf, self._file = None, source
            self.size = source.seek(0, 2)
            source.seek(0)
        else:
            self._buf, self._file = memoryview(source), None
            self.size = len(self._buf)

    def read(self, n: int) -> bytes:
        start = self.position
        self.position = min(self.size, start + n)
        return self._buf[start:self.position].tobytes() if self._file is None else self._file.read(self.position - start)

    def skip(self, n: int) -> int:
        """Pass over ``n`` bytes; returns how many there were."""
        start = self.position
        self.position = min(self.size, start + n)
        if self._file is not None:
            self._file.seek(self.position)
        return self.position - start


def _scaled_us(ts: int, units_per_second: int) -> int:
    """Timestamp in units of 1/units_per_second to whole microseconds (truncated)."""
    return ts * 1_000_000 // units_per_second


def _walk_pcap(reader: ByteReader, context: Context, want_data: bool, summary: Summary) -> Iterator[Frame]:
    rec = struct.Struct(context.order + "IIII")
    while True:
        hdr = reader.read(16)
        if not hdr:
            return
        if len(hdr) < 16:
            summary.status = STATUS_TRUNCATED
            return
        sec, frac, incl, orig = rec.unpack(hdr)
        data = reader.read(incl) if want_data else b""
        if (len(data) if want_data else reader.skip(incl)) < incl:
            summary.status = STATUS_TRUNCATED
            return
        context.seq += 1
        yield Frame(context.seq, sec * 1_000_000 + frac // context.divisor, orig, context.link_type, data)


def _tsresol(options: bytes, order: str) -> int:
    """Units per second from an interface's options (default microseconds)."""
    pos = 0
    while pos + 4 <= len(options):
        code, length = struct.unpack(order + "HH", options[pos:pos + 4])
        if code == 0:
            break
        value = options[pos + 4:pos + 4 + length]
        if code == OPTION_IF_TSRESOL and length >= 1:
            r = value[0]
            return 2 ** (r & 0x7F) if r & 0x80 else 10 ** r
        pos += 4 + length + (-length % 4)
    return 1_000_000


def _walk_pcapng(reader: ByteReader, context: Context, want_data: bool, summary: Summary) -> Iterator[Frame]:
    while True:
        hdr = reader.read(8)
        if not hdr:
            return
        if len(hdr) < 8:
            summary.status = STATUS_TRUNCATED
            return
        if hdr[:4] == PCAPNG_SHB:
            bom = reader.read(4)
            if len(bom) < 4:
                summary.status = STATUS_TRUNCATED
                return
            context.order = "<" if struct.unpack("<I", bom)[0] == PCAPNG_BYTE_ORDER_MAGIC else ">"
            total = struct.unpack(context.order + "I", hdr[4:8])[0]
            if total < 12 or reader.skip(total - 12) < total - 12:
                summary.status = STATUS_TRUNCATED
                return
            context.interfaces = []
            continue
        order, interfaces = context.order, context.interfaces
        btype, total = struct.unpack(order + "II", hdr)
        if total < 12:
            summary.status = STATUS_TRUNCATED
            return
        # Without data only the fields before a frame's bytes are read.
        length = total - 8 if want_data or btype == BLOCK_IDB else min(total - 8, 24)
        body = reader.read(length)
        if len(body) < length or reader.skip(total - 8 - length) < total - 8 - length:
            summary.status = STATUS_TRUNCATED
            return
        if length == total - 8:
            body = body[:-4]
        if btype == BLOCK_IDB and len(body) >= 8:
            link, _, snap = struct.unpack(order + "HHI", body[:8])
            interfaces.append((link, snap, _tsresol(body[8:], order)))
        elif btype in (BLOCK_EPB, BLOCK_OPB) and len(body) >= 20:
            if btype == BLOCK_EPB:
                iface, hi, lo, cap, orig = struct.unpack(order + "IIIII", body[:20])
            else:
                iface, _, hi, lo, cap, orig = struct.unpack(order + "HHIIII", body[:20])
            link, _, units = interfaces[iface] if iface < len(interfaces) else (1, 0, 1_000_000)
            context.seq += 1
            yield Frame(context.seq, _scaled_us((hi << 32) | lo, units), orig, link,
                        body[20:20 + cap] if want_data else b"")
        elif btype == BLOCK_SPB and len(body) >= 4:
            orig = struct.unpack(order + "I", body[:4])[0]
            link, snap, _ = interfaces[0] if interfaces else (1, 0, 1_000_000)
            cap = min(orig, snap) if snap else orig
            context.seq += 1
            yield Frame(context.seq, None, orig, link, body[4:4 + cap] if want_data else b"")


def _open(reader: ByteReader, summary: Summary) -> Context | None:
    """Read a capture's header; None if no records can follow."""
    head = reader.read(4)
    if not head:
        summary.status = STATUS_EMPTY
    elif head == PCAPNG_SHB:
        summary.format = "pcapng"
        reader.position = 0
        reader.skip(0)
        return Context("pcapng")
    elif head in PCAP_MAGIC:
        summary.format = "pcap"
        order, nanos = PCAP_MAGIC[head]
        rest = reader.read(20)
        if len(rest) == 20:
            link_type = struct.unpack(order + "I", rest[16:20])[0] & 0x0FFFFFFF
            return Context("pcap", order, 1000 if nanos else 1, link_type)
        summary.status = STATUS_TRUNCATED
    else:
        summary.status = STATUS_UNREADABLE
    return None


def _frames(reader: ByteReader, context: Context, want_data: bool, summary: Summary) -> Iterator[Frame]:
    walker = _walk_pcap if context.format == "pcap" else _walk_pcapng
    for frame in walker(reader, context, want_data, summary):
        summary.n_frames = frame.seq
        yield frame


def walk(source, want_data: bool = True) -> tuple[Iterator[Frame], Summary]:
    """Frames of one capture and its summary (filled in as the frames are consumed)."""
    reader, summary = ByteReader(source), Summary(format="unknown", status=STATUS_OK, n_frames=0)
    context = _open(reader, summary)
    return _frames(reader, context, want_data, summary) if context else iter(()), summary


def cut(source, size: int) -> tuple[Iterator[Piece], Summary]:
    """Consecutive pieces of one capture, each of about ``size`` bytes and whole records, and its summary.

    Only record headers are read.
    """
    reader, summary = ByteReader(source), Summary(format="unknown", status=STATUS_OK, n_frames=0)
    context = _open(reader, summary)

    def pieces() -> Iterator[Piece]:
        start, before = reader.position, deepcopy(context)
        for _ in _frames(reader, context, False, summary):
            if reader.position - start >= size:
                yield Piece(start, reader.position, before)
                start, before = reader.position, deepcopy(context)
        if context.seq > before.seq:
            yield Piece(start, reader.position, before)

    return pieces() if context else iter(()), summary


def piece_frames(data, context: Context) -> Iterator[Frame]:
    """The frames of one piece, from its bytes and its context."""
    return _frames(ByteReader(data), context, True, Summary(context.format, STATUS_OK, context.seq))
