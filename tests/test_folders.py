"""Folders of CSV files: every file below is made up for the test, broken ones included."""

import gzip

import pytest

from flowforge.plans import folders
from flowforge.sources import packet_export


def listing(spark, **files):
    rows = [(path, bytearray(content)) for path, content in files.items()]
    return spark.createDataFrame(rows, "path string, content binary")


def test_flow_files_align_by_name_and_keep_every_line(spark, scratch):
    packed = gzip.compress(b"saddr,rate,pkSeqID,category\n10.0.0.2,NaN,3,normal\n")
    files = listing(spark, **{
        "file:/a/one%20b+.csv": b'pkSeqID,stime,saddr,sport,category,subcategory,rate\r\n'
                                b'1,5.5,"10.0.0.1",80,"Normal ","slow, wide",4\r\n1,5.5,NA,0x08\r\n',
        "file:/a/sub/two.csv.gz": packed, "file:/a/cut.csv.gz": packed[:-12], "file:/a/empty.csv": b"",
        "file:/a/header.csv": b"pkSeqID\n", "file:/a/Upper.CSV": b"pkSeqID\n9\n", "file:/a/notes.txt": b"x\ny\n"})
    flows = folders.import_flow_files(files, f"{scratch}/bad")
    got = flows.select("session_id", "flow_start", "src_ip", "src_port", "label", "sub_label", "is_attack", "rate", "csv_file")
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, 5.5, "10.0.0.1", 80, "Normal ", "slow, wide", 1, 4.0, "one b+.csv"),
        (1, 5.5, None, None, None, None, None, None, "one b+.csv"),
        (3, None, "10.0.0.2", None, "normal", None, 0, None, "two.csv.gz")]
    bad = {tuple(r) for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert bad == {("file:/a/cut.csv.gz", "broken gzip"), ("file:/a/empty.csv", "no lines"), ("file:/a/header.csv", "no lines")}


def test_packet_exports_are_typed_with_position_and_capture_name(spark, scratch):
    files = listing(spark, **{
        "file:/p/Normal%20x.pcap.csv": b'ip.src,frame.time_epoch,udp.srcport,tcp.flags\n"10.0.0.1","7.25","53"\nNA,,,0x0012\n',
        "file:/p/none.pcap.csv": b""})
    got = folders.import_export_files(files, f"{scratch}/bad")
    assert got.columns == ["path", *packet_export.PACKET_COLUMNS]
    rows = got.orderBy("pkt_seq").select("source_file", "pkt_seq", "ts_us", "ip_src", "src_port", "tcp_flags").collect()
    assert [tuple(r) for r in rows] == [("Normal x.pcap", 1, 7_250_000, "10.0.0.1", 53, None),
                                        ("Normal x.pcap", 2, None, None, None, 18)]
    with pytest.raises(ValueError):
        folders.import_export_files(files.where("path like '%none%'"), f"{scratch}/none")
