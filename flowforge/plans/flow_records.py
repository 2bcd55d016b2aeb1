"""Jobs over imported flow-meter records (``flow_records``): import, checks and traffic analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforge.operators import analytics, reach
from flowforge.session import run_dir
from flowforge.sources import flow_csv
from flowforge.sources.tables import read_table

IMPORT_COLUMNS = ("session_id", "flow_start", "flow_end", "duration", "proto_name", "src_ip", "dst_ip",
                  "src_port", "dst_port", "pkt_count", "byte_count", "tcp_state", "label", "sub_label",
                  "is_attack", "source_file", "csv_file")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_records")


def flow_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow records renamed and typed into flow-table names, with attack flag and source."""
    return flow_csv.import_flows(_records(spark, data_dir)).select(*IMPORT_COLUMNS)


FLOW_CSV_IMPORT_SQL = """
SELECT pkSeqID AS session_id, CASE WHEN NOT (lower(CAST(stime AS VARCHAR)) LIKE '%nan%') THEN stime END AS flow_start,
  CASE WHEN NOT (lower(CAST(ltime AS VARCHAR)) LIKE '%nan%') THEN ltime END AS flow_end, CASE WHEN NOT (lower(CAST(dur AS VARCHAR)) LIKE '%nan%') THEN dur END AS duration,
  proto AS proto_name, CASE WHEN trim(saddr) <> '' THEN saddr END AS src_ip, CASE WHEN trim(daddr) <> '' THEN daddr END AS dst_ip,
  CASE WHEN regexp_full_match(sport, '[0-9]+') THEN TRY_CAST(sport AS INTEGER) END AS src_port,
  CASE WHEN regexp_full_match(dport, '[0-9]+') THEN TRY_CAST(dport AS INTEGER) END AS dst_port,
  pkts AS pkt_count, bytes AS byte_count, state AS tcp_state, category AS label, subcategory AS sub_label,
  CAST(lower(category) <> 'normal' AS INTEGER) AS is_attack, 'csv_import' AS source_file, csv_file
FROM flow_records"""


def flow_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per imported file: rows, rows cleaning would drop by reason, bad ports, missing labels. The rows are stored apart."""
    flow_csv_quarantine(spark, data_dir).write.parquet(run_dir(spark, "flow_csv_validation") + "/rejected")
    return flow_csv.validation(_records(spark, data_dir))


def flow_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records cleaning would drop, with their reasons, kept apart for review."""
    return flow_csv.quarantine(_records(spark, data_dir))


FLOW_CSV_VALIDATION_SQL = """
WITH r AS (SELECT csv_file, (stime IS NULL OR (lower(CAST(stime AS VARCHAR)) LIKE '%nan%')) AS no_start,
  (saddr IS NULL OR trim(saddr) = '' OR daddr IS NULL OR trim(daddr) = '') AS no_ip,
  (dur IS NULL OR (lower(CAST(dur AS VARCHAR)) LIKE '%nan%') OR dur < 0) AS bad_duration,
  ((sport IS NOT NULL AND NOT regexp_full_match(sport, '[0-9]+')) OR (dport IS NOT NULL AND NOT regexp_full_match(dport, '[0-9]+'))) AS bad_port,
  category IS NULL AS no_label FROM flow_records)
SELECT csv_file, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE no_start) AS BIGINT) AS no_start,
  CAST(count(*) FILTER (WHERE no_ip) AS BIGINT) AS no_ip, CAST(count(*) FILTER (WHERE bad_duration) AS BIGINT) AS bad_duration,
  CAST(count(*) FILTER (WHERE no_start OR no_ip OR bad_duration) AS BIGINT) AS n_dropped,
  CAST(count(*) FILTER (WHERE bad_port) AS BIGINT) AS bad_port, CAST(count(*) FILTER (WHERE no_label) AS BIGINT) AS no_label
FROM r GROUP BY csv_file"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per attack category exactly as written, ranked by count."""
    return analytics.label_distribution(_records(spark, data_dir))


LABEL_DISTRIBUTION_SQL = """
SELECT category AS label, CAST(count(*) AS BIGINT) AS n,
  CAST(row_number() OVER (ORDER BY count(*) DESC, category ASC NULLS LAST) AS INTEGER) AS rank
FROM flow_records GROUP BY category"""


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per protocol and destination port: connections, bytes, mean duration, request rate."""
    return analytics.traffic_summary(_records(spark, data_dir))


TRAFFIC_SUMMARY_SQL = """
WITH r AS (SELECT proto, CASE WHEN regexp_full_match(dport, '[0-9]+') THEN TRY_CAST(dport AS INTEGER) END AS dst_port,
  bytes, CASE WHEN NOT (lower(CAST(dur AS VARCHAR)) LIKE '%nan%') AND dur >= 0 THEN dur END AS d,
  CASE WHEN stime IS NOT NULL THEN CAST(floor(stime / 60) AS BIGINT) END AS m FROM flow_records)
SELECT proto, dst_port, CAST(count(*) AS BIGINT) AS connections, CAST(sum(bytes) AS BIGINT) AS total_bytes,
  avg(d) AS mean_duration, CAST(count(DISTINCT m) AS BIGINT) AS active_minutes,
  CASE WHEN count(DISTINCT m) > 0 THEN count(*) / count(DISTINCT m) END AS request_rate
FROM r GROUP BY proto, dst_port"""


def traffic_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows, packets and bytes per minute over the whole span, empty minutes as 0."""
    return analytics.traffic_timeseries(_records(spark, data_dir))


_SERIES_CTE = """
m AS (SELECT CAST(floor(stime / 60) AS BIGINT) AS minute, pkts, bytes FROM flow_records WHERE stime IS NOT NULL),
a AS (SELECT minute, count(*) AS flows, coalesce(sum(pkts), 0) AS pkts, coalesce(sum(bytes), 0) AS bytes FROM m GROUP BY minute),
series AS (SELECT s.range AS minute, CAST(coalesce(flows, 0) AS BIGINT) AS flows, CAST(coalesce(pkts, 0) AS BIGINT) AS pkts,
  CAST(coalesce(bytes, 0) AS BIGINT) AS bytes
  FROM range((SELECT min(minute) FROM m), (SELECT max(minute) FROM m) + 1) s LEFT JOIN a ON a.minute = s.range)"""
TRAFFIC_TIMESERIES_SQL = "WITH " + _SERIES_CTE + "\nSELECT * FROM series"


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes whose bytes exceed the mean + 3 sd of the 30 minutes before."""
    series = analytics.traffic_timeseries(_records(spark, data_dir))
    return analytics.spikes(series, "minute", "bytes")


TRAFFIC_SPIKES_SQL = "WITH " + _SERIES_CTE + """,
b AS (SELECT minute, bytes,
  count(*) OVER w AS n, avg(bytes) OVER w AS baseline_mean, stddev_samp(bytes) OVER w AS baseline_sd
  FROM series WINDOW w AS (ORDER BY minute ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT minute, bytes, baseline_mean, baseline_sd FROM b WHERE n >= 2 AND bytes > baseline_mean + 3 * baseline_sd"""


def volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per connection in 30 equal-width bins, empty bins kept."""
    return analytics.volume_histogram(_records(spark, data_dir), "bytes")


VOLUME_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(bytes AS DOUBLE) AS x FROM flow_records WHERE bytes IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) * 30 / (hi - lo)) AS INTEGER) + 1, 30) END AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(r.range AS INTEGER) AS bin,
  CASE WHEN hi = lo THEN lo ELSE lo + (r.range - 1) * ((hi - lo) / 30) END AS lower,
  CASE WHEN hi = lo THEN lo ELSE lo + r.range * ((hi - lo) / 30) END AS upper,
  CAST(coalesce(n, 0) AS BIGINT) AS n
FROM range(1, 31) r CROSS JOIN s LEFT JOIN c ON c.bin = r.range"""


def ddos_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations reached by at least 5 sources and 50 packets within one minute."""
    return analytics.ddos_targets(_records(spark, data_dir))


DDOS_TARGETS_SQL = """
SELECT daddr, CAST(floor(stime / 60) AS BIGINT) AS minute,
  CAST(count(DISTINCT CASE WHEN trim(saddr) <> '' THEN saddr END) AS BIGINT) AS sources,
  CAST(sum(pkts) AS BIGINT) AS pkts, CAST(count(*) AS BIGINT) AS flows
FROM flow_records WHERE daddr IS NOT NULL AND stime IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT CASE WHEN trim(saddr) <> '' THEN saddr END) >= 5 AND sum(pkts) >= 50"""


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each destination was under which kind of attack, from how many sources and how heavily."""
    return analytics.attack_episodes(_records(spark, data_dir))


ATTACK_EPISODES_SQL = """
WITH r AS (SELECT daddr, lower(category) AS category, saddr, pkts, bytes, stime AS s,
    CASE WHEN ltime IS NULL OR isnan(ltime) OR ltime < stime THEN stime ELSE ltime END AS e
  FROM flow_records WHERE trim(daddr) <> '' AND stime IS NOT NULL AND NOT isnan(stime) AND lower(category) <> 'normal'),
o AS (SELECT *, max(e) OVER (PARTITION BY daddr, category ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM r),
n AS (SELECT *, sum(CASE WHEN latest IS NULL OR s - latest > 120 THEN 1 ELSE 0 END)
        OVER (PARTITION BY daddr, category ORDER BY s ROWS UNBOUNDED PRECEDING) AS episode FROM o)
SELECT daddr, category, min(s) AS episode_start, max(e) AS episode_end, CAST(count(*) AS BIGINT) AS flows,
  CAST(count(DISTINCT CASE WHEN trim(saddr) <> '' THEN saddr END) AS BIGINT) AS sources,
  CAST(coalesce(sum(pkts), 0) AS BIGINT) AS total_pkts, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM n GROUP BY daddr, category, episode"""


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten source addresses that sent the most bytes."""
    return analytics.top_talkers(_records(spark, data_dir))


TOP_TALKERS_SQL = """
WITH h AS (SELECT saddr, sum(bytes) AS total_bytes, count(*) AS flows FROM flow_records
           WHERE trim(saddr) <> '' GROUP BY saddr)
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC NULLS LAST, saddr) AS INTEGER) AS rank, saddr,
  CAST(total_bytes AS BIGINT) AS total_bytes, CAST(flows AS BIGINT) AS flows
FROM h ORDER BY total_bytes DESC NULLS LAST, saddr LIMIT 10"""


def host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source address: volume, reach, attack flows, first and last seen."""
    return analytics.host_profiles(_records(spark, data_dir))


HOST_PROFILES_SQL = """
SELECT saddr, CAST(count(*) AS BIGINT) AS flows,
  CAST(count(DISTINCT CASE WHEN trim(daddr) <> '' THEN daddr END) AS BIGINT) AS destinations,
  CAST(count(DISTINCT CASE WHEN regexp_full_match(dport, '[0-9]+') THEN TRY_CAST(dport AS INTEGER) END) AS BIGINT) AS dst_ports,
  CAST(sum(pkts) AS BIGINT) AS total_pkts, CAST(sum(bytes) AS BIGINT) AS total_bytes,
  CAST(count(*) FILTER (WHERE lower(category) <> 'normal') AS BIGINT) AS attack_flows,
  min(CASE WHEN NOT (lower(CAST(stime AS VARCHAR)) LIKE '%nan%') THEN stime END) AS first_seen, max(CASE WHEN NOT (lower(CAST(ltime AS VARCHAR)) LIKE '%nan%') THEN ltime END) AS last_seen
FROM flow_records WHERE trim(saddr) <> '' GROUP BY saddr"""


def rolling_target_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination and minute: flows and different sources of the last hour, to see distributed attacks build up.

    The records are summarised per host and minute once; the stored summaries answer the rest.
    """
    stored = run_dir(spark, "rolling_target_sources") + "/summaries"
    summaries = reach.source_summaries(_records(spark, data_dir))
    summaries.write.parquet(stored)
    hours = reach.rolling_sources(spark.read.schema(summaries.schema).parquet(stored), minutes=60)
    return hours.select("daddr", "minute", F.col("flows").alias("flows_1h"), F.col("sources").alias("sources_1h"))
