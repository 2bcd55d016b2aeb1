"""Traffic analytics over flow tables and imported flow records.

Histograms, per-minute series, spikes, per-protocol summaries and host
rankings. Every aggregate is a grouped aggregation with partial (map-side)
combining; gap filling generates the minute range with ``spark.range`` and
rolling baselines are an offset join, so no step funnels a whole table
through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowforge.functions.parse import blank_to_null, nan_to_null, parse_port

HISTOGRAM_BINS = 30
SPIKE_LOOKBACK = 30
SPIKE_SIGMAS = 3.0
SPIKE_MIN_BASELINE = 2


def minute_of(seconds: Column | str) -> Column:
    """Epoch-aligned 60 s bucket number of an epoch-seconds column."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.floor(col / F.lit(60)).cast("bigint")


def fill_series(per_step: DataFrame, step_col: str, zeros: dict[str, object]) -> DataFrame:
    """Every step from the first to the last present, missing steps filled with ``zeros``.

    The span comes from a one-row aggregate; the steps are generated with a
    distributed ``spark.range`` and outer-joined to the data.
    """
    spark = per_step.sparkSession
    bounds = per_step.agg(F.min(step_col).alias("lo"), F.max(step_col).alias("hi")).first()
    if bounds["lo"] is None:
        return per_step.limit(0)
    steps = spark.range(int(bounds["lo"]), int(bounds["hi"]) + 1).withColumnRenamed("id", step_col)
    return (steps.join(per_step, step_col, "left")
            .fillna({k: v for k, v in zeros.items()}))


def volume_histogram(values: DataFrame, value_col: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram with all ``bins`` bins: ``(bin, lower, upper, n)``.

    Bin i covers [lo + (i-1)w, lo + iw); the last bin also holds the maximum. If
    every value is equal, bin 1 holds them all and every bound is that value.
    """
    spark = values.sparkSession
    v = values.select(F.col(value_col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("n"))
    if lo == hi:
        b = F.lit(1)
        lower = upper = F.lit(float(lo))
    else:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)) + 1, F.lit(bins))
        width = (hi - lo) / bins
        lower = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
        upper = F.lit(lo) + F.col("bin") * F.lit(width)
    counts = v.select(b.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", lower.cast("double").alias("lower"), upper.cast("double").alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def traffic_timeseries(records: DataFrame, time_col: str = "stime") -> DataFrame:
    """Flows, packets and bytes per minute, every minute of the span present."""
    per_minute = (records.where(F.col(time_col).isNotNull())
                  .groupBy(minute_of(time_col).alias("minute"))
                  .agg(F.count(F.lit(1)).alias("flows"),
                       F.coalesce(F.sum("pkts"), F.lit(0)).alias("pkts"),
                       F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")))
    return fill_series(per_minute, "minute", {"flows": 0, "pkts": 0, "bytes": 0}).select(
        "minute", F.col("flows").cast("bigint"), F.col("pkts").cast("bigint"), F.col("bytes").cast("bigint"))


def spikes(series: DataFrame, step_col: str, value_col: str, lookback: int = SPIKE_LOOKBACK,
           sigmas: float = SPIKE_SIGMAS, min_baseline: int = SPIKE_MIN_BASELINE) -> DataFrame:
    """Steps whose value exceeds mean + ``sigmas`` sample sd of the ``lookback`` steps before.

    The series must be gap-filled. Each step is joined to the steps it is a
    baseline for (an offset explode), so the rolling statistics are a grouped
    aggregation rather than an unpartitioned window.
    """
    offsets = F.sequence(F.lit(1), F.lit(lookback))
    baseline = (series.select(F.col(value_col).alias("_b"),
                              F.explode(offsets).alias("_k"), F.col(step_col).alias("_s"))
                .select((F.col("_s") + F.col("_k")).alias(step_col), "_b")
                .groupBy(step_col)
                .agg(F.count(F.lit(1)).alias("_n"), F.avg("_b").alias("baseline_mean"),
                     F.stddev_samp("_b").alias("baseline_sd")))
    return (series.join(baseline, step_col, "inner")
            .where((F.col("_n") >= min_baseline)
                   & (F.col(value_col) > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd")))
            .select(step_col, value_col, "baseline_mean", "baseline_sd"))


def traffic_summary(records: DataFrame) -> DataFrame:
    """Per protocol (as written) and destination port: connections, bytes, duration, request rate."""
    dur = nan_to_null("dur")
    return (records.groupBy(F.col("proto"), parse_port("dport").alias("dst_port"))
            .agg(F.count(F.lit(1)).alias("connections"),
                 F.sum("bytes").alias("total_bytes"),
                 F.avg(F.when(dur >= 0, dur)).alias("mean_duration"),
                 F.count_distinct(F.when(F.col("stime").isNotNull(), minute_of("stime"))).alias("active_minutes"))
            .select("proto", "dst_port", F.col("connections").cast("bigint"),
                    F.col("total_bytes").cast("bigint"), "mean_duration",
                    F.col("active_minutes").cast("bigint"),
                    F.when(F.col("active_minutes") > 0,
                           F.col("connections") / F.col("active_minutes")).alias("request_rate")))


def _rank_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` runs as a per-partition top-k and a merge of k rows
    per partition; only those k rows are numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def suspicious_hosts(flows: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` source IPs by flows flagged as scan, exfiltration, or flood of 2+ packets."""
    ind = lambda c: F.coalesce(F.col(c), F.lit(0)) == 1
    flagged = ind("scan_indicator") | ind("exfil_indicator") | (ind("flood_indicator") & (F.col("pkt_count") >= 2))
    per_host = (flows.where(F.col("src_ip").isNotNull()).groupBy("src_ip")
                .agg(F.count_if(flagged).alias("flagged_flows"), F.count(F.lit(1)).alias("flows"))
                .where(F.col("flagged_flows") > 0))
    return _rank_top(per_host, [F.desc("flagged_flows"), F.desc("flows"), F.asc("src_ip")], k).select(
        "rank", "src_ip", F.col("flagged_flows").cast("bigint"), F.col("flows").cast("bigint"))


def port_scan_hosts(conns: DataFrame, min_ports: int = 5) -> DataFrame:
    """(source, 60 s window) groups that reach at least ``min_ports`` distinct destination ports."""
    return (conns.where(F.col("ip_src").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("ip_src", minute_of("timestamp").alias("window"))
            .agg(F.count_distinct("tcp_dstport").alias("distinct_ports"),
                 F.count_distinct("ip_dst").alias("distinct_dsts"),
                 F.count(F.lit(1)).alias("conns"))
            .where(F.col("distinct_ports") >= min_ports)
            .select("ip_src", "window", F.col("distinct_ports").cast("bigint"),
                    F.col("distinct_dsts").cast("bigint"), F.col("conns").cast("bigint")))


def ddos_targets(records: DataFrame, min_sources: int = 5, min_packets: int = 50) -> DataFrame:
    """(destination, minute) groups reached by at least ``min_sources`` sources and ``min_packets`` packets."""
    return (records.where(F.col("daddr").isNotNull() & F.col("stime").isNotNull())
            .groupBy("daddr", minute_of("stime").alias("minute"))
            .agg(F.count_distinct(blank_to_null("saddr")).alias("sources"),
                 F.sum("pkts").alias("pkts"), F.count(F.lit(1)).alias("flows"))
            .where((F.col("sources") >= min_sources) & (F.col("pkts") >= min_packets))
            .select("daddr", "minute", F.col("sources").cast("bigint"), F.col("pkts").cast("bigint"),
                    F.col("flows").cast("bigint")))


def attack_episodes(records: DataFrame, timeout_s: int = 120) -> DataFrame:
    """Times during which a destination was under one kind of attack, with flows, sources and volume.

    An attack row continues an episode if it starts at most ``timeout_s`` after the
    latest end so far. Rows of one minute always share an episode (for timeouts of a
    minute or more), so rows are first summed per minute and source, and only
    the minutes of a destination are put in order.
    """
    if timeout_s < 60:
        raise ValueError("the timeout must be a minute or more")
    start, end = nan_to_null("stime"), nan_to_null("ltime")
    attacks = (records.withColumns({"start": start, "end": F.greatest(start, end), "category": F.lower("category")})
               .where(blank_to_null("daddr").isNotNull() & F.col("start").isNotNull() & (F.col("category") != "normal")))
    key = ["daddr", "category"]
    parts = (attacks.groupBy(*key, minute_of("start").alias("minute"), blank_to_null("saddr").alias("saddr"))
             .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("flows"),
                  F.sum("pkts").alias("pkts"), F.sum("bytes").alias("bytes")))
    by_minute = Window.partitionBy(*key).orderBy("minute")
    latest = F.max("end").over(by_minute.rowsBetween(Window.unboundedPreceding, -1))
    opens = latest.isNull() | (F.col("start") - latest > timeout_s)
    minutes = (parts.groupBy(*key, "minute").agg(F.min("start").alias("start"), F.max("end").alias("end"))
               .withColumn("opened", F.when(opens, F.col("start")))
               .select(*key, "minute", F.max("opened").over(by_minute).alias("episode_start")))
    return (parts.join(minutes, [*key, "minute"]).groupBy(*key, "episode_start")
            .agg(F.max("end").alias("episode_end"), F.sum("flows").alias("flows"),
                 F.count_distinct("saddr").alias("sources"), F.coalesce(F.sum("pkts"), F.lit(0)).alias("total_pkts"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes")))


def top_talkers(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` source addresses with the most bytes."""
    per_host = (records.where(blank_to_null("saddr").isNotNull()).groupBy("saddr")
                .agg(F.sum("bytes").alias("total_bytes"), F.count(F.lit(1)).alias("flows")))
    return _rank_top(per_host, [F.desc_nulls_last("total_bytes"), F.asc("saddr")], k).select(
        "rank", "saddr", F.col("total_bytes").cast("bigint"), F.col("flows").cast("bigint"))


def host_profiles(records: DataFrame) -> DataFrame:
    """Per source address: flows, reach, volume, attack flows, first and last seen."""
    cat = F.lower(F.col("category"))
    return (records.where(blank_to_null("saddr").isNotNull()).groupBy("saddr")
            .agg(F.count(F.lit(1)).alias("flows"),
                 F.count_distinct(blank_to_null("daddr")).alias("destinations"),
                 F.count_distinct(parse_port("dport")).alias("dst_ports"),
                 F.sum("pkts").alias("total_pkts"), F.sum("bytes").alias("total_bytes"),
                 F.count_if(cat.isNotNull() & (cat != "normal")).alias("attack_flows"),
                 F.min(nan_to_null("stime")).alias("first_seen"),
                 F.max(nan_to_null("ltime")).alias("last_seen"))
            .select("saddr", *[F.col(c).cast("bigint") for c in
                               ("flows", "destinations", "dst_ports", "total_pkts", "total_bytes",
                                "attack_flows")], "first_seen", "last_seen"))


def indicator_label_crosstab(flows: DataFrame) -> DataFrame:
    """Per label: flows and how many the scan, flood and exfiltration indicators flag."""
    ind = lambda c: F.coalesce(F.col(c), F.lit(0)) == 1
    any_flag = ind("scan_indicator") | ind("flood_indicator") | ind("exfil_indicator")
    return (flows.groupBy("label")
            .agg(F.count(F.lit(1)).alias("flows"), F.count_if(ind("scan_indicator")).alias("scans"),
                 F.count_if(ind("flood_indicator")).alias("floods"),
                 F.count_if(ind("exfil_indicator")).alias("exfils"), F.count_if(any_flag).alias("flagged"))
            .select("label", *[F.col(c).cast("bigint") for c in ("flows", "scans", "floods", "exfils", "flagged")],
                    (F.col("flagged") / F.col("flows")).alias("flagged_share")))


def label_distribution(records: DataFrame, label_col: str = "category") -> DataFrame:
    """Rows per label exactly as written (missing is its own group), ranked by count.

    The ranking window runs over the per-label counts, one row per label.
    """
    counts = records.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc_nulls_last("label"))
    return counts.select("label", F.col("n").cast("bigint"), F.row_number().over(w).cast("int").alias("rank"))
