"""Column expressions over flows: direction-free keys, port/protocol classes, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowforge.functions.parse import ColumnLike, _col

# Destination ports of IoT messaging protocols: MQTT, MQTT over TLS, CoAP, CoAP over DTLS.
IOT_PORTS = (1883, 8883, 5683, 5684)

# IP protocol numbers with a printed name; other numbers print as digits.
PROTOCOL_NAMES = {6: "TCP", 17: "UDP", 1: "ICMP", 58: "ICMPv6"}

# Attack classes by capture file name: the first rule whose substring occurs in
# the lower-cased name wins; no match gives "Unknown".
LABEL_RULES = (
    ("DDoS", ("ddos",)),
    ("DoS", ("dos",)),
    ("Reconnaissance", ("recon", "scan")),
    ("Theft", ("theft", "keylog", "exfil")),
    ("Normal", ("normal", "benign")),
)
UNKNOWN_LABEL = "Unknown"
NORMAL_LABEL = "Normal"


def _na(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("NA"))


def flow_key(ip_a: ColumnLike, ip_b: ColumnLike, port_a: ColumnLike, port_b: ColumnLike,
             proto: ColumnLike) -> Column:
    """Direction-free 5-tuple key ``lowIP_highIP_lowPort_highPort_proto``.

    IPs compare as text (bytewise) and ports as integers, each pair on its own,
    so both directions of a conversation share one key. A pair with a missing
    member prints ``NA`` for both of its parts, as does a missing protocol.
    """
    ia, ib, pa, pb = _col(ip_a), _col(ip_b), _col(port_a), _col(port_b)
    ips_ok = ia.isNotNull() & ib.isNotNull()
    ports_ok = pa.isNotNull() & pb.isNotNull()
    return F.concat_ws(
        "_",
        _na(F.when(ips_ok, F.least(ia, ib))),
        _na(F.when(ips_ok, F.greatest(ia, ib))),
        _na(F.when(ports_ok, F.least(pa, pb))),
        _na(F.when(ports_ok, F.greatest(pa, pb))),
        _na(_col(proto)),
    )


def port_class(port: ColumnLike) -> Column:
    """IANA port range: well_known (< 1024), registered (< 49152), dynamic; unknown if missing."""
    p = _col(port)
    return (F.when(p.isNull(), "unknown").when(p < 1024, "well_known")
            .when(p < 49152, "registered").otherwise("dynamic"))


def protocol_name(proto: ColumnLike) -> Column:
    """Protocol name for 6, 17, 1 and 58; ``Unknown`` if missing; else the number as text."""
    p = _col(proto).cast("int")
    expr = F.when(p.isNull(), "Unknown")
    for number, name in PROTOCOL_NAMES.items():
        expr = expr.when(p == number, name)
    return expr.otherwise(p.cast("string"))


def is_iot_port(port: ColumnLike) -> Column:
    """1 if the port is an IoT messaging port, else 0 (also when missing)."""
    return F.coalesce(_col(port).isin(*IOT_PORTS), F.lit(False)).cast("int")


def label_from_name(name: ColumnLike, rules=LABEL_RULES, default: str = UNKNOWN_LABEL) -> Column:
    """Attack class from a file name by ordered substring rules on its lower-cased text."""
    lower = F.lower(_col(name))
    expr = None
    for label, needles in rules:
        cond = None
        for needle in needles:
            hit = lower.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def attack_flag(label: ColumnLike) -> Column:
    """1 unless the label is exactly ``Normal`` (so ``Unknown`` counts as an attack)."""
    lab = _col(label)
    return F.when(lab.isNull(), F.lit(1)).otherwise((lab != NORMAL_LABEL).cast("int"))


def text_attack_flag(label: ColumnLike) -> Column:
    """For imported labels: 0 if the lower-cased text is exactly ``normal``, 1 otherwise, NULL if missing."""
    return (F.lower(_col(label)) != "normal").cast("int")
