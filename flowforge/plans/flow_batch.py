"""Jobs over a flow table (``flow_batch``): fitting, scaling, splitting, monitoring, ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.operators import analytics, cleaning, scaling, selection, splitting
from flowforge.session import run_dir
from flowforge.sources.tables import read_table


def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_batch")


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(cleaning.nan_as_missing(_batch(spark, data_dir)))


def median_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median per numeric column of the flows cleaning keeps, and the gaps it fills."""
    return cleaning.median_fill_values(_kept(spark, data_dir))


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill values from a quantile sketch (rank error <= n / 10000), for very large inputs."""
    return cleaning.median_fill_values(_kept(spark, data_dir), exact=False).withColumnRenamed(
        "median", "approx_median")


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which numeric flow columns cleaning drops as constant after median filling."""
    return cleaning.constant_columns(_kept(spark, data_dir))


_NUMERIC_FLOW_COLUMNS = (
    "src_port", "dst_port", "proto", "flow_start", "flow_end", "duration", "pkt_count", "byte_count",
    "mean_pkt_len", "min_pkt_len", "max_pkt_len", "std_pkt_len", "pkt_rate", "byte_rate", "mean_ttl",
    "min_ttl", "mean_win_size", "mean_ack_rtt", "tcp_flags_agg", "has_syn", "has_fin", "has_rst",
    "has_psh", "has_ack", "icmp_type_mode", "mean_iat", "std_iat", "min_iat", "max_iat", "has_dns",
    "has_http", "has_mqtt", "pkt_per_byte", "byte_per_sec_log", "pkt_per_sec_log", "duration_log",
    "is_bidirectional", "tcp_flag_entropy", "iat_cv", "is_iot_proto", "scan_indicator",
    "flood_indicator", "exfil_indicator", "is_attack",
)
_INT_FLOW_COLUMNS = {"src_port", "dst_port", "proto", "pkt_count", "byte_count", "tcp_flags_agg", "has_syn",
                     "has_fin", "has_rst", "has_psh", "has_ack", "icmp_type_mode", "has_dns", "has_http",
                     "has_mqtt", "is_bidirectional", "is_iot_proto", "scan_indicator", "flood_indicator",
                     "exfil_indicator", "is_attack"}
_KEPT_SQL = ("(SELECT * FROM flow_batch WHERE flow_start IS NOT NULL AND src_ip IS NOT NULL "
             "AND dst_ip IS NOT NULL AND duration >= 0)")
MEDIAN_FILL_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, median(CAST({c} AS DOUBLE)) AS median, "
    + (f"trunc(median(CAST({c} AS DOUBLE)))" if c in _INT_FLOW_COLUMNS else f"median(CAST({c} AS DOUBLE))")
    + f" AS fill_value, CAST(count(*) - count({c}) AS BIGINT) AS n_filled FROM {_KEPT_SQL} k HAVING count({c}) > 0"
    for c in _NUMERIC_FLOW_COLUMNS)
CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, (count({c}) > 0 AND count(*) > 1 AND min({c}) = max({c})) AS is_constant "
    f"FROM {_KEPT_SQL} k" for c in _NUMERIC_FLOW_COLUMNS)


def etl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row run report over the flow table as given; also written as CSV."""
    from flowforge.operators.report import etl_report as build, save_report
    report = build(_batch(spark, data_dir), normalize_method=scaling.MINMAX)
    save_report(report, f"{run_dir(spark, 'etl_report')}/report")
    return report


ETL_REPORT_SQL = """
WITH d AS (SELECT label, count(*) AS n FROM flow_batch GROUP BY label),
dist AS (SELECT string_agg(label || ':' || CAST(n AS VARCHAR), '; ' ORDER BY n DESC, label) AS s FROM d)
SELECT CAST(count(*) AS BIGINT) AS n_records, (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE flow_batch)) AS n_features,
  'min-max' AS normalize_method, CAST(count(*) FILTER (WHERE is_attack = 1) AS BIGINT) AS n_attack,
  CAST(count(*) FILTER (WHERE is_attack = 0) AS BIGINT) AS n_normal,
  round_even(100.0 * count(*) FILTER (WHERE is_attack = 1) / count(*), 2) AS pct_attack,
  (SELECT s FROM dist) AS label_distribution
FROM flow_batch"""


def indicator_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: flows and how many the scan, flood and exfiltration heuristics flag."""
    return analytics.indicator_label_crosstab(_batch(spark, data_dir))


INDICATOR_LABEL_CROSSTAB_SQL = """
SELECT label, CAST(count(*) AS BIGINT) AS flows,
  CAST(count(*) FILTER (WHERE scan_indicator = 1) AS BIGINT) AS scans,
  CAST(count(*) FILTER (WHERE flood_indicator = 1) AS BIGINT) AS floods,
  CAST(count(*) FILTER (WHERE exfil_indicator = 1) AS BIGINT) AS exfils,
  CAST(count(*) FILTER (WHERE scan_indicator = 1 OR flood_indicator = 1 OR exfil_indicator = 1) AS BIGINT) AS flagged,
  count(*) FILTER (WHERE scan_indicator = 1 OR flood_indicator = 1 OR exfil_indicator = 1) / count(*) AS flagged_share
FROM flow_batch GROUP BY label"""


def suspicious_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten source IPs by flows flagged as scan, exfiltration or multi-packet flood."""
    return analytics.suspicious_hosts(_batch(spark, data_dir))


SUSPICIOUS_HOSTS_SQL = """
WITH h AS (SELECT src_ip, count(*) FILTER (WHERE coalesce(scan_indicator, 0) = 1 OR coalesce(exfil_indicator, 0) = 1
    OR (coalesce(flood_indicator, 0) = 1 AND pkt_count >= 2)) AS flagged_flows, count(*) AS flows
  FROM flow_batch WHERE src_ip IS NOT NULL GROUP BY src_ip)
SELECT CAST(row_number() OVER (ORDER BY flagged_flows DESC, flows DESC, src_ip) AS INTEGER) AS rank, src_ip,
  CAST(flagged_flows AS BIGINT) AS flagged_flows, CAST(flows AS BIGINT) AS flows
FROM h WHERE flagged_flows > 0 ORDER BY flagged_flows DESC, flows DESC, src_ip LIMIT 10"""


def _scaled_cols(df: DataFrame) -> list[str]:
    return scaling.scaled_columns(df, exclude=("is_attack", "flow_start", "flow_end"))


def _fit(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    batch = _batch(spark, data_dir)
    scaler = scaling.fit_scaler(batch, _scaled_cols(batch), method)
    path = f"{run_dir(spark, 'scaler_fit')}/scaler"
    scaling.save_scaler(scaler, path)
    return scaling.load_scaler(spark, path)


def minmax_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a min-max scaler on the flow table, save it as a table and read it back."""
    return _fit(spark, data_dir, scaling.MINMAX)


def zscore_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a z-score scaler on the flow table, save it as a table and read it back."""
    return _fit(spark, data_dir, scaling.ZSCORE)


_SCALED_FLOW_COLUMNS = [c for c in _NUMERIC_FLOW_COLUMNS if c not in ("is_attack", "flow_start", "flow_end")]
MINMAX_SCALER_FIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, 'min-max' AS method, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, "
    f"CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS sd, count({c}) = 0 AS all_na FROM flow_batch"
    for c in _SCALED_FLOW_COLUMNS)
ZSCORE_SCALER_FIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, 'z-score' AS method, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, "
    f"avg({c}) AS mean, CASE WHEN count({c}) > 0 THEN coalesce(stddev_samp({c}), 0) END AS sd, "
    f"count({c}) = 0 AS all_na FROM flow_batch"
    for c in _SCALED_FLOW_COLUMNS)


def minmax_scaled_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale every scaled column with parameters fitted on the same table."""
    batch = _batch(spark, data_dir)
    cols = _scaled_cols(batch)
    scaler = scaling.fit_scaler(batch, cols, scaling.MINMAX).collect()
    scaled = scaling.apply_scaler(batch, scaler)
    return scaled.select("session_id", *[F.col(c).cast("double") for c in cols])


MINMAX_SCALED_BATCH_SQL = "WITH s AS (SELECT " + ", ".join(
    f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _SCALED_FLOW_COLUMNS) + " FROM flow_batch)\nSELECT session_id, " + ", ".join(
    f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / CAST(hi_{c} - lo_{c} AS DOUBLE) END AS {c}"
    for c in _SCALED_FLOW_COLUMNS) + " FROM flow_batch, s"


def scaler_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved scaler to the new flow batch, column by column, and write the scaled batch."""
    batch = _batch(spark, data_dir)
    rows = read_table(spark, data_dir, "scaler_params").collect()
    exprs = scaling.scale_expressions(batch, rows)
    scaled = batch.select("session_id", *[e.alias(c) for c, e in exprs.items()])
    path = f"{run_dir(spark, 'scaler_inference')}/scaled"
    scaled.write.mode("overwrite").parquet(path, compression="snappy")
    return spark.read.parquet(path)


def scaler_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved min-max column: batch values below or above the fitted range."""
    return scaling.range_violations(_batch(spark, data_dir), read_table(spark, data_dir, "scaler_params"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split with exactly floor(0.8 n) training rows."""
    return splitting.train_test_split(_batch(spark, data_dir).select("session_id"), ["session_id"])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/15/15 split per label, written as train, val and test folders."""
    from flowforge.sources.sinks import write_split
    batch = _batch(spark, data_dir)
    split = splitting.stratified_split(batch, ["session_id"], "label")
    path = f"{run_dir(spark, 'stratified_split')}/flows"
    write_split(split, path)
    return spark.read.parquet(path).select("session_id", "label", "split")


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flow feature: how well it alone tells attacks from normal traffic, its rank, and the better feature it repeats."""
    flows = _batch(spark, data_dir)
    return selection.select_features(flows, scaling.scaled_columns(flows), "is_attack")
