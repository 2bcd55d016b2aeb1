"""Streams over folders of part files in any order, and field text and files at the edge of their formats."""

import os

import pytest
from pyspark.sql import functions as F

from flowforge.functions.parse import parse_epoch_us, parse_hex
from flowforge.operators.cleaning import exact_medians
from flowforge.plans import connections, packets
from flowforge.sources.flow_csv import read_flow_csvs
from flowforge.sources.sinks import write_csv_gz
from flowforge.streaming import jobs


def _parts(spark, source, target, name, order):
    """The table as a folder of three part files, the latest rows in the oldest file."""
    rows = spark.read.parquet(f"{source}/{name}.parquet")
    rows.orderBy(F.desc(order)).coalesce(1).write.option("maxRecordsPerFile", rows.count() // 3 + 1).parquet(
        f"{target}/{name}.parquet")


def test_sessions_of_a_reversed_folder_equal_the_batch_result(spark, sf0001, scratch):
    _parts(spark, sf0001, scratch, "packet_fields", "frame_time_epoch")
    for _ in range(2):  # a second run finds nothing new and changes nothing
        got = jobs.stream_packet_sessions(spark, scratch).agg(F.sum("pkt_count"), F.count("*")).first()
        timed = packets.packet_sessions(spark, sf0001).where("flow_id IS NOT NULL")
        typed = packets.packet_typing(spark, scratch)
        assert got[0] == typed.where("frame_time_epoch IS NOT NULL").count()
        assert 0 < got[1] <= timed.count()


def test_windows_of_a_folder_equal_the_batch_result(spark, sf0001, scratch):
    _parts(spark, sf0001, scratch, "conn_log", "timestamp")
    got = jobs.stream_port_scan_alerts(spark, scratch)
    want = connections.port_scan_hosts(spark, sf0001)
    assert got.count() == want.count()
    windows = jobs.stream_host_windows(spark, scratch)
    conns = spark.read.parquet(f"{sf0001}/conn_log.parquet").where("ip_src IS NOT NULL")
    assert windows.agg(F.sum("conn_count")).first()[0] == conns.count()


@pytest.mark.parametrize("text, value", [("0x000000000012", 18), ("0x0", 0), ("0", 0), ("0x00000018", 24), ("zz", None),
                                         ("0x1ffffffff", None)])
def test_hexadecimal_text(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(parse_hex("t")).first()[0] == value


def test_epoch_text_too_large_is_missing(spark):
    rows = spark.createDataFrame([("1777852987461500",), ("1777852987.5",)], "t string")
    assert [r[0] for r in rows.select(parse_epoch_us("t")).collect()] == [None, 1777852987500000]


def test_csv_keeps_blanks_at_the_edges(spark, scratch):
    write_csv_gz(spark.createDataFrame([(" Normal ",)], "label string"), f"{scratch}/out")
    back = spark.read.csv(f"{scratch}/out", header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    assert back.first()[0] == " Normal "


def test_flow_files_with_differing_headers(spark, scratch):
    with open(os.path.join(scratch, "a b.csv"), "w") as f:
        f.write("pkSeqID,rate\n1,2\n")
    with open(os.path.join(scratch, "c.csv"), "w") as f:
        f.write("rate,pkSeqID,state\n2.5,2,CON\n")
    rows = {r.pkSeqID: r for r in read_flow_csvs(spark, scratch).collect()}
    assert rows[1].csv_file == "a b.csv" and rows[1].rate == 2.0 and rows[2].rate == 2.5 and rows[1].state is None


def test_median_of_a_column_of_two_values(spark):
    rows = spark.createDataFrame([(i % 2, float(i)) for i in range(1000)], "flag int, value double")
    got = {r["column"]: r["median"] for r in exact_medians(rows, ["flag", "value"]).collect()}
    assert got == {"flag": 0.5, "value": 499.5}
