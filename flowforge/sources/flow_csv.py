"""Flow-meter CSV records: read files of mixed headers, rename, type and validate.

A flow meter writes one row per flow record with names such as ``saddr`` and
``stime``. Importing renames the known columns to flow-table names, types
them, flags attacks from the label text and passes every other column through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowforge.functions.flow import text_attack_flag
from flowforge.functions.parse import (DIGITS_PATTERN, base_name, blank_to_null, nan_to_null, parse_port,
                                        percent_decode)

# Flow-meter column -> flow-table column.
RENAMES = {
    "pkSeqID": "session_id", "stime": "flow_start", "ltime": "flow_end", "dur": "duration",
    "proto": "proto_name", "saddr": "src_ip", "daddr": "dst_ip", "sport": "src_port",
    "dport": "dst_port", "pkts": "pkt_count", "bytes": "byte_count", "state": "tcp_state",
    "category": "label", "subcategory": "sub_label",
}

# Types of the renamed columns (other columns keep their types).
TYPES = {
    "session_id": "bigint", "flow_start": "double", "flow_end": "double", "duration": "double",
    "proto_name": "string", "src_ip": "string", "dst_ip": "string", "src_port": "int", "dst_port": "int",
    "pkt_count": "bigint", "byte_count": "bigint", "tcp_state": "string", "label": "string",
    "sub_label": "string",
}

IMPORT_SOURCE = "csv_import"


def import_flows(records: DataFrame) -> DataFrame:
    """Renamed, typed flow records with ``is_attack`` and ``source_file``; other columns pass through.

    Ports are integers only when all decimal digits; blank IPs and NaN numbers
    are missing; ``is_attack`` is 0 only for the label text ``normal`` (any case,
    untrimmed) and missing when the label is.
    """
    df = records.withColumnsRenamed({k: v for k, v in RENAMES.items() if k in records.columns})
    exprs = {}
    for name, kind in TYPES.items():
        if name not in df.columns:
            continue
        col = F.col(name)
        if name in ("src_port", "dst_port"):
            exprs[name] = parse_port(col.cast("string"))
        elif name in ("src_ip", "dst_ip"):
            exprs[name] = blank_to_null(col.cast("string"))
        elif kind == "double":
            exprs[name] = nan_to_null(col.try_cast("double"))
        else:
            exprs[name] = col.try_cast(kind)
    for f in df.schema.fields:
        if f.name not in exprs and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs[f.name] = nan_to_null(f.name)
    df = df.withColumns(exprs)
    if "label" in df.columns:
        df = df.withColumn("is_attack", text_attack_flag("label"))
    if "source_file" not in df.columns:
        df = df.withColumn("source_file", F.lit(IMPORT_SOURCE))
    return df


def validation(records: DataFrame) -> DataFrame:
    """Per ``csv_file``: rows, rows cleaning would drop and why, unusable ports, missing labels."""
    c = F.col
    no_start = c("stime").isNull() | F.isnan("stime")
    no_ip = blank_to_null("saddr").isNull() | blank_to_null("daddr").isNull()
    bad_duration = c("dur").isNull() | F.isnan("dur") | (c("dur") < 0)

    def bad(port: str):
        return c(port).isNotNull() & ~c(port).rlike(DIGITS_PATTERN)

    return (records.groupBy("csv_file")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(no_start).alias("no_start"),
                 F.count_if(no_ip).alias("no_ip"), F.count_if(bad_duration).alias("bad_duration"),
                 F.count_if(no_start | no_ip | bad_duration).alias("n_dropped"),
                 F.count_if(bad("sport") | bad("dport")).alias("bad_port"),
                 F.count_if(c("category").isNull()).alias("no_label"))
            .select("csv_file", *[F.col(x).cast("bigint") for x in
                                  ("n_rows", "no_start", "no_ip", "bad_duration", "n_dropped",
                                   "bad_port", "no_label")]))


def quarantine(records: DataFrame) -> DataFrame:
    """Records cleaning would drop, with every reason that applies."""
    c = F.col
    reasons = F.array(
        F.when(c("stime").isNull() | F.isnan("stime"), F.lit("no_start")),
        F.when(blank_to_null("saddr").isNull() | blank_to_null("daddr").isNull(), F.lit("no_ip")),
        F.when(c("dur").isNull() | F.isnan("dur") | (c("dur") < 0), F.lit("bad_duration")))
    return (records.withColumn("reasons", F.filter(reasons, lambda x: x.isNotNull()))
            .where(F.size("reasons") > 0))


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    return jvm, spark.sparkContext._jsc.hadoopConfiguration()


def list_csv_files(spark: SparkSession, root: str) -> list[str]:
    """``.csv`` and ``.csv.gz`` files under ``root`` (a folder, recursively, or a glob)."""
    jvm, conf = _hadoop(spark)
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    statuses = fs.globStatus(path) or []
    found = []
    stack = list(statuses)
    while stack:
        st = stack.pop()
        if st.isDirectory():
            stack.extend(fs.listStatus(st.getPath()))
        else:
            name = st.getPath().toString()
            if name.endswith(".csv") or name.endswith(".csv.gz"):
                found.append(name)
    return sorted(found)


def read_header(spark: SparkSession, path: str) -> str:
    """The first line of a (possibly compressed) text file; reads only that line."""
    jvm, conf = _hadoop(spark)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(hpath)
    stream = fs.open(hpath)
    if codec is not None:
        stream = codec.createInputStream(stream)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def read_flow_csvs(spark: SparkSession, root: str, file_col: str = "csv_file") -> DataFrame:
    """All flow CSV files under ``root`` as one table, columns aligned by name.

    Files are grouped by header and each group is read in one scan, so a
    column never lands under another's name; groups are unioned by name with
    absent columns missing. Types are inferred per group and clashing types
    fall back to text. ``file_col`` holds each row's file base name.
    """
    files = list_csv_files(spark, root)
    if not files:
        raise FileNotFoundError(f"no .csv or .csv.gz files under {root}")
    groups: dict[str, list[str]] = {}
    for f in files:
        groups.setdefault(read_header(spark, f), []).append(f)
    parts = []
    for paths in groups.values():
        part = (spark.read.option("header", True).option("inferSchema", True)
                .option("nullValue", "").option("mode", "PERMISSIVE").csv(paths)
                .withColumn(file_col, percent_decode(base_name(F.col("_metadata.file_path")))))
        parts.append(part)
    return union_by_name(parts)


NUMBERS = {"int", "bigint", "double"}


def union_by_name(parts: Sequence[DataFrame]) -> DataFrame:
    """Union by column name; absent columns are missing. Differing numbers become double, other clashing types text."""
    types: dict[str, set] = {}
    for p in parts:
        for f in p.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    clash = {name for name, kinds in types.items() if len(kinds) > 1}
    out = None
    for p in parts:
        p = p.withColumns({c: F.col(c).cast("double" if types[c] <= NUMBERS else "string")
                           for c in clash if c in p.columns})
        out = p if out is None else out.unionByName(p, allowMissingColumns=True)
    return out
