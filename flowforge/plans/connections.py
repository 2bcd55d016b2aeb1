"""Jobs over the connection log (``conn_log``): host windows, gaps, ratios, port scans, splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.operators import analytics, cleaning, hosts, scaling, splitting
from flowforge.session import cut_lineage, run_dir
from flowforge.sources.tables import read_table

COUNT_COLUMNS = ("frame_len", "bytes_fwd", "bytes_bwd", "packets_fwd", "packets_bwd")
ZSCORE_EPSILON = 1e-6


def _conns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conn_log")


def conn_fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connection log with missing numeric values replaced by 0."""
    return cleaning.fill_zero(_conns(spark, data_dir))


CONN_FILL_ZERO_SQL = """
SELECT coalesce(conn_id, 0) AS conn_id, coalesce(timestamp, 0) AS timestamp, ip_src, ip_dst,
  coalesce(tcp_dstport, 0) AS tcp_dstport, coalesce(frame_len, 0) AS frame_len, coalesce(bytes_fwd, 0) AS bytes_fwd,
  coalesce(bytes_bwd, 0) AS bytes_bwd, coalesce(packets_fwd, 0) AS packets_fwd, coalesce(packets_bwd, 0) AS packets_bwd
FROM conn_log"""


def direction_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection: forward-to-backward byte and packet ratios."""
    return hosts.direction_ratios(_conns(spark, data_dir)).select("conn_id", "bytes_ratio", "packets_ratio")


DIRECTION_RATIOS_SQL = """
SELECT conn_id, bytes_fwd / (bytes_bwd + 1) AS bytes_ratio, packets_fwd / (packets_bwd + 1) AS packets_ratio
FROM conn_log"""


def host_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and 60 s window: connections, distinct destinations and ports, mean frame size."""
    return hosts.host_window_stats(_conns(spark, data_dir))


_HOST_WINDOW_CTE = """
hw AS (SELECT ip_src, CAST(floor(timestamp / 60) AS BIGINT) AS window, CAST(count(*) AS BIGINT) AS conn_count,
  CAST(count(DISTINCT coalesce(ip_dst, '\x01NULL')) AS BIGINT) AS unique_dst,
  CAST(count(DISTINCT coalesce(CAST(tcp_dstport AS VARCHAR), 'NULL')) AS BIGINT) AS unique_ports,
  CASE WHEN count(frame_len) = count(*) THEN avg(frame_len) END AS mean_pkt_size
FROM conn_log GROUP BY ALL)"""
HOST_WINDOW_STATS_SQL = "WITH " + _HOST_WINDOW_CTE + "\nSELECT * FROM hw"


def host_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each connection with its (source, 60 s window) statistics attached."""
    return hosts.host_window_join(_conns(spark, data_dir)).select(
        "conn_id", "ip_src", "window", "conn_count", "unique_dst", "unique_ports", "mean_pkt_size")


HOST_WINDOW_JOIN_SQL = "WITH " + _HOST_WINDOW_CTE + """
SELECT c.conn_id, c.ip_src, CAST(floor(c.timestamp / 60) AS BIGINT) AS window, hw.conn_count, hw.unique_dst,
  hw.unique_ports, hw.mean_pkt_size
FROM conn_log c LEFT JOIN hw ON c.ip_src IS NOT DISTINCT FROM hw.ip_src
  AND CAST(floor(c.timestamp / 60) AS BIGINT) IS NOT DISTINCT FROM hw.window"""


def host_iat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection: seconds since the source's previous connection, and the source's variation."""
    return hosts.host_iat(_conns(spark, data_dir)).select("conn_id", "ip_src", "iat", "iat_cv")


HOST_IAT_SQL = """
WITH g AS (SELECT conn_id, ip_src,
  timestamp - lag(timestamp) OVER (PARTITION BY ip_src ORDER BY timestamp ASC NULLS FIRST, conn_id) AS iat FROM conn_log)
SELECT conn_id, ip_src, iat, stddev_samp(iat) OVER (PARTITION BY ip_src) / (avg(iat) OVER (PARTITION BY ip_src) + 0.000001) AS iat_cv
FROM g"""


def port_scan_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources reaching at least five distinct destination ports in one 60 s window."""
    return analytics.port_scan_hosts(_conns(spark, data_dir))


PORT_SCAN_HOSTS_SQL = """
SELECT ip_src, CAST(floor(timestamp / 60) AS BIGINT) AS window, CAST(count(DISTINCT tcp_dstport) AS BIGINT) AS distinct_ports,
  CAST(count(DISTINCT ip_dst) AS BIGINT) AS distinct_dsts, CAST(count(*) AS BIGINT) AS conns
FROM conn_log WHERE ip_src IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL HAVING count(DISTINCT tcp_dstport) >= 5"""


def approx_unique_dst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and 60 s window: exact connections, sketched distinct destinations."""
    return hosts.approx_unique_dst(_conns(spark, data_dir))


def _standardised(split: DataFrame, cols: list[str], job: str) -> dict[str, Column]:
    """(x - mean) / (sd + 1e-6) per column, with mean and sample sd of the training rows (0 if undefined).

    The saved scaler holds the divisors, so that applying it gives the same values.
    """
    spark = split.sparkSession
    fitted = scaling.fit_scaler(split.where(F.col("split") == "train"), cols, scaling.ZSCORE).collect()
    rows = [r.asDict() | {"mean": r["mean"] or 0.0, "sd": (r["sd"] or 0.0) + ZSCORE_EPSILON} for r in fitted]
    scaling.save_scaler(spark.createDataFrame(rows, scaling.SCALER_SCHEMA), f"{run_dir(spark, job)}/scaler")
    return {r["column"]: (F.col(r["column"]).cast("double") - F.lit(r["mean"])) / F.lit(r["sd"]) for r in rows}


def train_fitted_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of connections; count columns z-scored with train-only statistics, missing counts as 0.

    The fitted table is saved next to the run.
    """
    conns = cleaning.fill_zero(_conns(spark, data_dir), list(COUNT_COLUMNS)).select("conn_id", *COUNT_COLUMNS)
    split = cut_lineage(splitting.train_test_split(conns, ["conn_id"]))
    scaled = _standardised(split, list(COUNT_COLUMNS), "train_fitted_zscore")
    return split.select("conn_id", "split", *[scaled[c].alias(c) for c in COUNT_COLUMNS])


ENHANCED_EXCLUDE = ("conn_id", "timestamp", "window", "split")


def enhanced_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enhanced connection features: ratios, host windows, host gaps, zero fill, 80/20 split, train-fitted z-scores.

    Every numeric feature except ids, time, bucket and split is standardised with
    statistics of the training rows; the fitted table is saved next to the run.
    """
    filled = cleaning.fill_zero(hosts.enhanced_features(_conns(spark, data_dir)))
    split = cut_lineage(splitting.train_test_split(filled, ["conn_id"]))
    cols = [c for c in cleaning.numeric_columns(split) if c not in ENHANCED_EXCLUDE]
    return split.withColumns(_standardised(split, cols, "enhanced_pipeline"))
