"""HTTP requests from TCP streams; all streams are made up for the test."""

import random
import re
import struct

import pytest

from flowforge.plans.captures import http_requests
from flowforge.sources import captures, tcp_streams
from tests.test_captures import A, B, ethernet_ipv4_tcp

TEXT = (b"GET /index.html?a=1 HTTP/1.1\r\nAccept: */*\r\nhOST:  shop.example \t\r\nHost: second.example\r\n\r\n"
        b"POST /form HTTP/1.0\r\nContent-Length: 20\r\n\r\nGET /in/body HTTP/1.1\r\r\n"
        b"noise GET /no HTTP/1.1\r\nget /lower HTTP/1.1\r\nGET  /two-blanks HTTP/1.1\r\nPUT /x HTTP/2.0\r\n"
        b"HEAD /first HTTP/1.1\r\nHEAD /" + b"y" * 90 + b" HTTP/1.1\r\nHost:\r\n\r\nDELETE /open HTTP/1.1\r\nHost: cut")
WANTED = [("GET", "/index.html?a=1", "shop.example"), ("POST", "/form", None), ("HEAD", "/first", ""), ("HEAD", "/" + "y" * 90, ""),
          ("DELETE", "/open", None)]


def _plain(segments) -> list:
    """Requests by writing every byte to its place, then looking at whole lines between gaps."""
    byte, when = {}, {}
    for place, ts_us, _, data in sorted(segments, key=lambda s: s[1:3]):
        for i, b in enumerate(data, place):
            if i not in byte:
                byte[i], when[i] = b, ts_us
    found, places = [], sorted(byte)
    runs = []
    for i in places:
        if not runs or i != runs[-1][-1] + 1:
            runs.append([])
        runs[-1].append(i)
    for run in runs:
        at, open_requests = 0, []
        lines = bytes(byte[i] for i in run).split(b"\r\n")
        for line in lines[:-1]:
            m = re.fullmatch(rb"([A-Z]+) ([!-~]+) HTTP/1\.[01]", line)
            if m:
                open_requests.append([when[run[at]], m[1].decode(), m[2].decode(), None])
                found.append(open_requests[-1])
            elif not line:
                open_requests = []
            elif line.lower().startswith(b"host:"):
                for r in open_requests:
                    r[3] = line[5:].strip(b" \t").decode()
                open_requests = []
            at += len(line) + 2
    return sorted(map(tuple, found), key=str)


@pytest.mark.parametrize("seed", range(200))
def test_any_cut_gives_the_requests_of_the_assembled_bytes(seed):
    rng = random.Random(seed)
    segments = []
    for _ in range(rng.choice([5, 40, 300])):
        start = rng.randrange(len(TEXT))
        data = TEXT[start:start + rng.choice([1, 2, 10, 60, 400])]
        if rng.random() < 0.1:  # another copy with other content
            data = data.replace(b"e", b"3")
        segments.append((start, rng.randrange(50), len(segments), data))
    got = list(tcp_streams.requests(tcp_streams.in_order(sorted(segments))))
    assert sorted(got, key=str) == _plain(segments)


def _frames(text, first_seq, size, rng, port=40000):
    """A SYN, then ``text`` cut into segments, some sent twice, in any order."""
    parts = [ethernet_ipv4_tcp(A, B, port, 80, 0x18, seq=(first_seq + 1 + i) % 2 ** 32, payload=text[i:i + size])
             for i in range(0, len(text), size)]
    parts += rng.sample(parts, len(parts) // 3)
    rng.shuffle(parts)
    return [ethernet_ipv4_tcp(A, B, port, 80, 0x02, seq=first_seq), *parts]


def _pcap(frames, snap=65535):
    out = struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, snap, 1)
    return out + b"".join(struct.pack("<IIII", 1_700_000_000 + i, 0, len(f[:snap]), len(f)) + f[:snap] for i, f in enumerate(frames))


def test_requests_in_captures(spark):
    rng = random.Random(0)
    files = {
        "whole": _pcap(_frames(TEXT, 7, 10_000, rng)),
        "wrapped": _pcap(_frames(TEXT, 2 ** 32 - 100, 3, rng)),
        # The second SYN starts a new stream at a sequence number inside the first one.
        "port used again": _pcap(_frames(TEXT, 1000, 50, rng) + _frames(TEXT, 1100, 11, rng)),
        "two ports": _pcap(_frames(TEXT, 5, 40, rng) + _frames(TEXT, 5, 40, rng, port=40001)),
        "cut short": _pcap(_frames(b"GET /seen HTTP/1.1\r\nHost: lost.example\r\n\r\n", 5, 1000, rng), snap=54 + 22),
        "empty": b"",
    }
    listing = spark.createDataFrame([(f"file:/in/{n}.pcap", c) for n, c in files.items()], "path string, content binary")
    decoded = captures.only_frames(captures.decoded_frames(listing, keep=("tcp_payload",)))
    got = {}
    for r in tcp_streams.http_requests(decoded).collect():
        assert (r["ip_src"], r["ip_dst"], r["dst_port"]) == ("10.0.0.1", "10.0.0.2", 80)
        got.setdefault(r["path"][9:-5], []).append((r["method"], r["target"], r["host"]))
    once = sorted(WANTED, key=str)
    assert {n: sorted(rows, key=str) for n, rows in got.items()} == {
        "whole": once, "wrapped": once, "port used again": sorted(WANTED * 2, key=str), "two ports": sorted(WANTED * 2, key=str),
        "cut short": [("GET", "/seen", None)]}


def test_requests_of_the_capture_table(spark, data_root):
    folder = f"{data_root}/sf0.1"
    whole = 0
    for row in spark.read.parquet(f"{folder}/capture_files.parquet").where(r"path rlike '\\.(pcap|pcapng|cap)$'").collect():
        whole += len(re.findall(rb"[A-Z]+ [!-~]+ HTTP/1\.[01]\r\n", bytes(row["content"])))
    rows = http_requests(spark, folder).collect()
    assert len(rows) == whole > 0
    assert all(r["host"] for r in rows)
