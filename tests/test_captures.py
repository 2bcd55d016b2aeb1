"""Capture decoding on files written byte by byte in the test (all content made up for the test)."""

import os
import struct

import pytest
from pyspark.sql import functions as F

from flowforge.sources import capture_format, captures


def ethernet_ipv4_tcp(src, dst, sport, dport, flags, seq=1, ack=0, payload=b"", vlan=False):
    tcp = struct.pack(">HHIIBBHHH", sport, dport, seq, ack, 5 << 4, flags, 1024, 0, 0) + payload
    ip = struct.pack(">BBHHHBBH4s4s", 0x45, 0, 20 + len(tcp), 0, 0, 64, 6, 0, bytes(src), bytes(dst)) + tcp
    eth = b"\x00" * 12 + (b"\x81\x00\x00\x05" if vlan else b"") + b"\x08\x00"
    return eth + ip


def ethernet_ipv4_udp_dns(src, dst, name):
    q = b"".join(bytes([len(p)]) + p.encode() for p in name.split(".")) + b"\x00" + b"\x00\x01\x00\x01"
    dns = b"\x12\x34\x01\x00\x00\x01\x00\x00\x00\x00\x00\x00" + q
    udp = struct.pack(">HHHH", 5353, 53, 8 + len(dns), 0) + dns
    ip = struct.pack(">BBHHHBBH4s4s", 0x45, 0, 20 + len(udp), 0, 0, 64, 17, 0, bytes(src), bytes(dst)) + udp
    return b"\x00" * 12 + b"\x08\x00" + ip


def pcap(frames, order="<", nanos=False, cut=0):
    magic = 0xA1B23C4D if nanos else 0xA1B2C3D4
    out = struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, 65535, 1)
    for i, fr in enumerate(frames):
        frac = 500_000_000 if nanos else 500_000
        out += struct.pack(order + "IIII", 1_700_000_000 + i, frac, len(fr), len(fr)) + fr
    return out[:len(out) - cut] if cut else out


def pcapng(frames):
    shb_body = struct.pack("<IHHq", 0x1A2B3C4D, 1, 0, -1)
    out = struct.pack("<II", 0x0A0D0D0A, 12 + len(shb_body)) + shb_body + struct.pack("<I", 12 + len(shb_body))
    opt = struct.pack("<HHB3x", 9, 1, 9) + struct.pack("<HH", 0, 0)
    idb_body = struct.pack("<HHI", 1, 0, 65535) + opt
    out += struct.pack("<II", 1, 12 + len(idb_body)) + idb_body + struct.pack("<I", 12 + len(idb_body))
    for i, fr in enumerate(frames):
        ts = (1_700_000_000 + i) * 1_000_000_000 + 123_456_789
        data = fr + b"\x00" * (-len(fr) % 4)
        body = struct.pack("<IIIII", 0, ts >> 32, ts & 0xFFFFFFFF, len(fr), len(fr)) + data
        out += struct.pack("<II", 6, 12 + len(body)) + body + struct.pack("<I", 12 + len(body))
    return out


A, B = [10, 0, 0, 1], [10, 0, 0, 2]
SYN = ethernet_ipv4_tcp(A, B, 40000, 1883, 0x02, seq=100)
SYNACK = ethernet_ipv4_tcp(B, A, 1883, 40000, 0x12, seq=500, ack=101, vlan=True)
PUB = ethernet_ipv4_tcp(A, B, 40000, 1883, 0x18, seq=101, ack=501, payload=b"\x30\x05hello")
GET = ethernet_ipv4_tcp(A, B, 40001, 80, 0x18, seq=1, ack=1, payload=b"GET / HTTP/1.1\r\n")
DNS = ethernet_ipv4_udp_dns(A, B, "Sensor-1.xn--bcher-kva.example")


def test_walker_statuses():
    assert capture_format.walk(b"")[1].status == "empty"
    frames, summary = capture_format.walk(b"not a capture")
    assert list(frames) == [] and summary.status == "unreadable"
    frames, summary = capture_format.walk(pcap([SYN, SYNACK], cut=3))
    assert [f.seq for f in frames] == [1] and summary.status == "truncated" and summary.n_frames == 1


def test_bad_first_block_is_truncation():
    """A pcapng file with a good header whose next block claims to be 3 bytes long."""
    frames, summary = capture_format.walk(pcapng([])[:28] + struct.pack("<II", 1, 3))
    assert list(frames) == [] and (summary.format, summary.status) == ("pcapng", "truncated")


@pytest.mark.parametrize("size", [1, 150, 1 << 20])
def test_pieces_give_the_same_frames(size):
    """Among them a second section with other byte order and interfaces, and a cut end."""
    many = [SYN, SYNACK, PUB, GET, DNS] * 5
    for data in (pcap(many), pcap(many, order=">", nanos=True), pcapng(many), pcapng(many) + pcapng(many[::-1]), pcapng(many)[:-9],
                 pcap(many, cut=3), pcap([]), pcapng([]), b"", b"x"):
        frames, whole = capture_format.walk(data)
        frames = list(frames)
        pieces, summary = capture_format.cut(data, size)
        pieces = list(pieces)
        assert [f for p in pieces for f in capture_format.piece_frames(data[p.start:p.end], p.context)] == frames
        assert summary == whole and all(a.end == b.start for a, b in zip(pieces, pieces[1:]))
        assert len(pieces) == (len(frames) if size == 1 else min(len(frames), 1) if size > 150 else len(pieces))


def test_files_by_path_are_read_in_pieces(spark, scratch):
    many = [SYN, SYNACK, PUB, GET, DNS] * 40
    files = {"a b+c.pcap": pcap(many), "deep/next.pcapng": pcapng(many), "cut.cap": pcap(many, cut=7), "empty.pcap": b"",
             "UP.PCAP": pcap(many), "notes.txt": b"text"}
    os.makedirs(f"{scratch}/deep")
    for name, data in files.items():
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(data)
    by_path = captures.list_capture_files(spark, scratch)
    with_bytes = captures.capture_listing(captures.read_capture_files(spark, scratch))
    assert "content" not in by_path.columns and by_path.count() == with_bytes.count() == 3  # Spark lists no empty files
    assert captures.capture_pieces(by_path, 2000).where("start IS NOT NULL").groupBy("path").count().agg(F.min("count")).first()[0] > 3
    rows = [sorted(map(str, captures.raw_frames(listing, size).collect()))
            for listing, size in ((by_path, 2000), (with_bytes, 2000), (with_bytes, 1 << 30))]
    assert rows[0] == rows[1] == rows[2] and len(rows[0]) == 3 * len(many) - 1 + 3


@pytest.fixture(scope="module")
def listing(spark):
    files = [("file:/c/a%20b+c.pcap", pcap([SYN, SYNACK, PUB, GET])),
             ("file:/c/big.pcap", pcap([SYN, DNS], order=">", nanos=True)),
             ("file:/c/x/next.pcapng", pcapng([DNS, SYN])),
             ("file:/c/cut.cap", pcap([SYN, SYNACK], cut=5)),
             ("file:/c/empty.pcap", b""),
             ("file:/c/notes.txt", b"hello"),
             ("file:/c/UP.PCAP", pcap([SYN]))]
    df = spark.createDataFrame([(p, len(c), c) for p, c in files], "path string, length bigint, content binary")
    return captures.capture_listing(df)


def test_listing_is_case_sensitive(listing):
    names = sorted(r.file_name for r in listing.collect())
    assert names == ["a b+c.pcap", "big.pcap", "cut.cap", "empty.pcap", "next.pcapng"]


def test_health(listing):
    got = {r.path.rsplit("/", 1)[1]: (r.format, r.n_frames, r.status) for r in captures.capture_health(captures.capture_pieces(listing)).collect()}
    assert got == {"a%20b+c.pcap": ("pcap", 4, "ok"), "big.pcap": ("pcap", 2, "ok"),
                   "next.pcapng": ("pcapng", 2, "ok"), "cut.cap": ("pcap", 1, "truncated"),
                   "empty.pcap": ("unknown", 0, "empty")}


def test_decoded_fields(listing):
    rows = {(r.source_file, r.pkt_seq): r for r in captures.packets_from_captures(listing).collect()}
    syn = rows[("a b+c.pcap", 1)]
    assert (syn.ip_src, syn.ip_dst, syn.src_port, syn.dst_port, syn.ip_proto, syn.tcp_flags, syn.ip_ttl) == (
        "10.0.0.1", "10.0.0.2", 40000, 1883, 6, 2, 64)
    assert syn.ts_us == 1_700_000_000_500_000 and syn.frame_len == len(SYN)
    synack = rows[("a b+c.pcap", 2)]
    assert (synack.ip_src, synack.tcp_flags, synack.tcp_window_size_value) == ("10.0.0.2", 0x12, 1024)
    assert synack.tcp_analysis_ack_rtt == pytest.approx(1.0)
    assert rows[("a b+c.pcap", 3)].mqtt_msgtype == 3
    assert rows[("a b+c.pcap", 4)].http_request_method == "GET"
    dns = rows[("big.pcap", 2)]
    assert dns.dns_qry_name == "Sensor-1.xn--bcher-kva.example" and dns.ts_us == 1_700_000_001_500_000
    ng = rows[("next.pcapng", 1)]
    assert ng.dns_qry_name == "Sensor-1.xn--bcher-kva.example" and ng.ts_us == 1_700_000_000_123_456
    assert ("cut.cap", 2) not in rows and ("cut.cap", 1) in rows


def test_ack_round_trips(listing):
    rtt = captures.ack_round_trips(captures.only_frames(captures.decoded_frames(listing))).collect()
    pairs = sorted((r.source_file, r.pkt_seq, r.acked_seq) for r in rtt)
    assert ("a b+c.pcap", 2, 1) in pairs and ("a b+c.pcap", 3, 2) in pairs


def test_round_trips_across_seconds(spark):
    """Segments (up) and acknowledgements (down) of one number, made up, against a plain walk in time order."""
    import random
    draw = random.Random(4)
    rows, want, last = [], [], None
    for seq, ts in enumerate(sorted(draw.randrange(8_000_000) for _ in range(300)), 1):
        up = draw.random() < 0.4
        ends = ("a", "b", 1, 2) if up else ("b", "a", 2, 1)
        rows.append(("f", "f", seq, ts, *ends, 0 if up else 16, 100, 110, 10 if up else 0))
        if not up and last:
            want.append((seq, last[0], (ts - last[1]) / 1e6))
        last = (seq, ts) if up else None
    frames = spark.createDataFrame(rows, "path string, source_file string, pkt_seq long, ts_us long, ip_src string, ip_dst string, "
                                         "src_port int, dst_port int, tcp_flags int, tcp_seq long, tcp_ack long, tcp_payload_len int")
    got = sorted((r.pkt_seq, r.acked_seq, r.ack_rtt) for r in captures.ack_round_trips(frames).collect())
    assert got == want
