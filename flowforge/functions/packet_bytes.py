"""Protocol header fields from raw frame bytes, as Spark column expressions.

Offsets follow the published header layouts (Ethernet II with an optional
802.1Q tag, IPv4, IPv6, TCP, UDP, ICMP, DNS). A field that lies beyond the
captured bytes is NULL. All expressions run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# pcap link-layer types handled: Ethernet, raw IP, IPv4, Linux cooked capture.
LINK_ETHERNET, LINK_RAW, LINK_IPV4, LINK_LINUX_SLL = 1, 101, 228, 113
ETHERTYPE_IPV4, ETHERTYPE_IPV6 = 0x0800, 0x86DD
VLAN_TAGS = (0x8100, 0x88A8)
PROTO_ICMP, PROTO_TCP, PROTO_UDP = 1, 6, 17
DNS_PORT = 53
MQTT_PORTS = (1883, 8883)
# HTTP request methods recognised at the start of a TCP payload.
HTTP_METHODS = ("GET", "POST", "PUT", "DELETE", "HEAD", "OPTIONS", "PATCH", "CONNECT", "TRACE")
# Most labels a DNS name can have (255 bytes, at least 2 per label).
MAX_DNS_LABELS = 128
# Bytes of a DNS message kept for name decoding: the 12-byte header plus a full name and more.
DNS_MESSAGE_BYTES = 300


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def uint(frame: Column, offset, size: int) -> Column:
    """Unsigned big-endian integer of ``size`` bytes at 0-based ``offset``; NULL past the end."""
    off = _lit(offset)
    raw = frame.substr(off + 1, F.lit(size))
    return F.when(off.isNotNull() & (F.length(frame) >= off + size),
                  F.conv(F.hex(raw), 16, 10).cast("bigint"))


def dotted_ipv4(frame: Column, offset) -> Column:
    """Four bytes at ``offset`` as dotted-quad text."""
    off = _lit(offset)
    parts = [uint(frame, off + i, 1).cast("string") for i in range(4)]
    return F.when(F.length(frame) >= off + 4, F.concat_ws(".", *parts))


def latin1(frame: Column, offset, size) -> Column:
    return F.decode(frame.substr(_lit(offset) + 1, _lit(size)), "ISO-8859-1")


def dns_first_name(frame: Column, qname_offset: Column) -> Column:
    """The first question name of a DNS message whose question starts at ``qname_offset``.

    Walks the length-prefixed labels with a bounded ``aggregate``; NULL if the
    name is cut off by the capture or uses a compression pointer.
    """
    init = F.struct(qname_offset.cast("int").alias("pos"), F.lit("").alias("name"),
                    F.lit(False).alias("done"), F.lit(False).alias("bad"))

    def step(acc, _):
        n = uint(frame, acc["pos"], 1).cast("int")
        stop = acc["done"] | acc["bad"]
        end = n == 0
        broken = n.isNull() | (n >= 0x40) | (F.length(frame) < acc["pos"] + 1 + n)
        label = latin1(frame, acc["pos"] + 1, n)
        name = F.when(acc["name"] == "", label).otherwise(F.concat(acc["name"], F.lit("."), label))
        return F.when(stop, acc).otherwise(
            F.when(end, F.struct(acc["pos"].alias("pos"), acc["name"].alias("name"),
                                 F.lit(True).alias("done"), F.lit(False).alias("bad")))
            .when(broken, F.struct(acc["pos"].alias("pos"), acc["name"].alias("name"),
                                   F.lit(False).alias("done"), F.lit(True).alias("bad")))
            .otherwise(F.struct((acc["pos"] + 1 + n).alias("pos"), name.alias("name"),
                                F.lit(False).alias("done"), F.lit(False).alias("bad"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MAX_DNS_LABELS)), init, step,
                       lambda acc: F.when(acc["done"] & (acc["name"] != ""), acc["name"]))


def decode_headers(frames):
    """Add the packet fields decoded from ``frame`` (bytes) and ``link_type``.

    Adds ``ip_src``, ``ip_dst``, ``ip_proto``, ``ip_ttl``, ``src_port``, ``dst_port``,
    ``tcp_flags``, ``tcp_window_size_value``, ``icmp_type``, ``dns_message``
    (the DNS payload bytes, decoded by ``with_dns_name``), ``http_request_method``,
    ``mqtt_msgtype`` and, for TCP, ``tcp_seq``, ``tcp_ack``, ``tcp_payload_len``
    (used for ACK round trips) and ``tcp_payload``, its captured bytes.
    """
    fr = F.col("frame")
    link = F.col("link_type")
    eth_type0 = uint(fr, 12, 2)
    vlan = eth_type0.isin(*VLAN_TAGS)
    version = F.shiftright(uint(fr, 0, 1), 4)
    df = frames.withColumns({
        "_eth": (F.when(link == LINK_ETHERNET, F.when(vlan, uint(fr, 16, 2)).otherwise(eth_type0))
                 .when(link.isin(LINK_RAW, LINK_IPV4),
                       F.when(version == 4, F.lit(ETHERTYPE_IPV4)).when(version == 6, F.lit(ETHERTYPE_IPV6)))
                 .when(link == LINK_LINUX_SLL, uint(fr, 14, 2))),
        "_l3": (F.when(link == LINK_ETHERNET, F.when(vlan, F.lit(18)).otherwise(F.lit(14)))
                .when(link.isin(LINK_RAW, LINK_IPV4), F.lit(0))
                .when(link == LINK_LINUX_SLL, F.lit(16))),
    })
    l3 = F.col("_l3")
    is4 = F.col("_eth") == ETHERTYPE_IPV4
    is6 = F.col("_eth") == ETHERTYPE_IPV6
    ihl = (uint(fr, l3, 1).bitwiseAND(F.lit(0x0F)) * 4).cast("int")
    first_fragment = uint(fr, l3 + 6, 2).bitwiseAND(F.lit(0x1FFF)) == 0
    df = df.withColumns({
        "_proto4": F.when(is4, uint(fr, l3 + 9, 1).cast("int")),
        "_l4proto": F.when(is4, uint(fr, l3 + 9, 1)).when(is6, uint(fr, l3 + 6, 1)).cast("int"),
        "_l4": F.when(is4 & first_fragment, l3 + ihl).when(is6, l3 + 40),
        "_l4len": F.when(is4, uint(fr, l3 + 2, 2) - ihl).when(is6, uint(fr, l3 + 4, 2)),
    })
    l4 = F.col("_l4")
    tcp = F.col("_l4proto") == PROTO_TCP
    udp = F.col("_l4proto") == PROTO_UDP
    sport = uint(fr, l4, 2).cast("int")
    dport = uint(fr, l4 + 2, 2).cast("int")
    data_off = (F.shiftright(uint(fr, l4 + 12, 1), 4) * 4).cast("int")
    df = df.withColumns({
        "ip_src": F.when(is4, dotted_ipv4(fr, l3 + 12)),
        "ip_dst": F.when(is4, dotted_ipv4(fr, l3 + 16)),
        "ip_proto": F.col("_proto4"),
        "ip_ttl": F.when(is4, uint(fr, l3 + 8, 1).cast("int")),
        "src_port": F.when(tcp | udp, sport),
        "dst_port": F.when(tcp | udp, dport),
        "tcp_flags": F.when(tcp, uint(fr, l4 + 12, 2).bitwiseAND(F.lit(0x0FFF)).cast("int")),
        "tcp_window_size_value": F.when(tcp, uint(fr, l4 + 14, 2).cast("int")),
        "tcp_seq": F.when(tcp, uint(fr, l4 + 4, 4)),
        "tcp_ack": F.when(tcp, uint(fr, l4 + 8, 4)),
        "_payload": F.when(tcp, l4 + data_off).when(udp, l4 + 8),
        "tcp_payload_len": F.when(tcp, F.greatest(F.col("_l4len") - data_off, F.lit(0))),
        "icmp_type": F.when(is4 & (F.col("_proto4") == PROTO_ICMP), uint(fr, l4, 1).cast("int")),
    })
    payload = F.col("_payload")
    has_payload = F.length(fr) > payload
    dns = udp & ((F.col("src_port") == DNS_PORT) | (F.col("dst_port") == DNS_PORT))
    method = F.regexp_extract(latin1(fr, payload, F.lit(8)), r"^(" + "|".join(HTTP_METHODS) + r") ", 1)
    mqtt = tcp & (F.col("src_port").isin(*MQTT_PORTS) | F.col("dst_port").isin(*MQTT_PORTS))
    df = df.withColumns({
        "dns_message": F.when(dns & has_payload, fr.substr(payload + 1, F.lit(DNS_MESSAGE_BYTES))),
        "tcp_payload": F.when(tcp, fr.substr(payload + 1, F.col("tcp_payload_len").cast("int"))),
        "http_request_method": F.when(tcp & has_payload & (method != ""), method),
        "mqtt_msgtype": F.when(mqtt & (F.col("tcp_payload_len") > 0) & has_payload,
                               F.shiftright(uint(fr, payload, 1), 4).cast("int")),
    })
    return df.drop("_eth", "_l3", "_proto4", "_l4proto", "_l4", "_l4len", "_payload")


def with_dns_name(df):
    """Replace ``dns_message`` with ``dns_qry_name``, the first question name.

    Kept apart from ``decode_headers`` so the label walk can run in a later
    stage than the header decode, which then stays in generated code.
    """
    return df.withColumn("dns_qry_name", dns_first_name(F.col("dns_message"), F.lit(12))).drop("dns_message")
