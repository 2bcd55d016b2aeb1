"""Text parsing, labels and classes."""

import re

from pyspark.sql import functions as F

from flowforge.functions.flow import flow_key, label_from_name, port_class, protocol_name
from flowforge.functions.parse import parse_epoch_us, parse_hex, parse_int, percent_decode
from flowforge.sources import packet_export


def test_flags_and_numbers(spark):
    df = spark.createDataFrame([("0x0012",), ("12",), ("zz",), ("",), ("NA",), ("0x00000018",), (None,)], "s string")
    got = [tuple(r) for r in df.select(parse_hex("s"), parse_int("s")).collect()]
    assert got == [(18, None), (18, 12), (None, None), (None, None), (None, None), (24, None), (None, None)]


def test_epoch_is_exact(spark):
    df = spark.createDataFrame([("1700000000.000001999",), ("1700000000",), ("x",)], "s string")
    assert [r[0] for r in df.select(parse_epoch_us("s")).collect()] == [1700000000000001, 1700000000000000, None]


def test_labels_first_rule_wins(spark):
    names = ["DDoS_x.pcap", "dos_scan.cap", "abnormal_sensor.pcap", "OS_Scan.pcapng", "Keylogging.pcap",
             "capture.pcap", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(label_from_name("n")).collect()]
    assert got == ["DDoS", "DoS", "Normal", "Reconnaissance", "Theft", "Unknown", "Unknown"]


def test_port_and_protocol_classes(spark):
    df = spark.createDataFrame([(1023,), (1024,), (49151,), (49152,), (None,)], "p int")
    assert [r[0] for r in df.select(port_class("p")).collect()] == [
        "well_known", "registered", "registered", "dynamic", "unknown"]
    df = spark.createDataFrame([(6,), (17,), (1,), (58,), (47,), (None,)], "p int")
    assert [r[0] for r in df.select(protocol_name("p")).collect()] == ["TCP", "UDP", "ICMP", "ICMPv6", "47", "Unknown"]


def test_percent_decoding_keeps_plus(spark):
    df = spark.createDataFrame([("Normal%20coap+x.pcap",)], "s string")
    assert df.select(percent_decode(F.col("s"))).first()[0] == "Normal coap+x.pcap"


def test_flow_csv_folder_round_trip(spark, scratch):
    """Two made-up flow files with different headers (one gzip) read back aligned by name."""
    import gzip
    import os

    from flowforge.sources.flow_csv import import_flows, read_flow_csvs
    os.makedirs(f"{scratch}/csv/old")
    with open(f"{scratch}/csv/a.csv", "w") as f:
        f.write("pkSeqID,stime,saddr,daddr,sport,dport,dur,category,state\n")
        f.write("1,100.5,10.0.0.1,10.0.0.2,80,0x0008,1.5,Normal,CON\n")
    with gzip.open(f"{scratch}/csv/old/b.csv.gz", "wt") as f:
        f.write("daddr,saddr,pkSeqID,stime,dur,category,sport,dport\n")
        f.write("10.0.0.9,,1,200.0,-1,DoS,53,53\n")
    df = import_flows(read_flow_csvs(spark, f"{scratch}/csv"))
    rows = {r.csv_file: r for r in df.collect()}
    a, b = rows["a.csv"], rows["b.csv.gz"]
    assert (a.src_ip, a.dst_ip, a.src_port, a.dst_port, a.is_attack, a.tcp_state) == (
        "10.0.0.1", "10.0.0.2", 80, None, 0, "CON")
    assert (b.src_ip, b.dst_ip, b.src_port, b.duration, b.is_attack, b.tcp_state) == (
        None, "10.0.0.9", 53, -1.0, 1, None)
    assert a.source_file == "csv_import"


def test_typing_packets_is_compiled(spark, capsys):
    """The JVM interprets methods of more than 8000 bytes, which takes several times as long."""
    export = spark.range(3).select(F.lit("a.pcap").alias("source_file"), F.col("id").alias("pkt_seq"),
                                   *[F.col("id").cast("string").alias(c) for c in packet_export.EXPORT_FIELDS])
    packets = packet_export.type_packets(export)
    packets.withColumn("key", flow_key("ip_src", "ip_dst", "src_port", "dst_port", "ip_proto")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
