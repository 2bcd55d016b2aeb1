"""Per-host behaviour over a connection log: windows, joins, inter-arrival times, direction ratios.

The connection log has one row per connection with ``timestamp`` (epoch
seconds), ``ip_src``, ``ip_dst``, ``tcp_dstport``, ``frame_len`` and direction
counters. A single source may own a large share of the rows, so per-host
ordering uses time slices (see ``operators.sessions``) and per-host statistics
are partial aggregations joined back with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowforge.operators.analytics import minute_of
from flowforge.operators.sessions import gaps

WINDOW_S = 60
IAT_CV_EPSILON = 1e-6
# Time slice for spreading one host's ordering over several tasks.
HOST_SLICE_S = 600


def direction_ratios(conns: DataFrame) -> DataFrame:
    """Add ``bytes_ratio`` = fwd / (bwd + 1) and ``packets_ratio`` likewise; NULL if an input is."""
    return conns.withColumns({
        "bytes_ratio": F.try_divide(F.col("bytes_fwd").cast("double"), F.col("bytes_bwd") + 1),
        "packets_ratio": F.try_divide(F.col("packets_fwd").cast("double"), F.col("packets_bwd") + 1),
    })


def with_window(conns: DataFrame, width_s: int = WINDOW_S) -> DataFrame:
    """Add ``window`` = floor(timestamp / width): an epoch-aligned tumbling bucket number."""
    return conns.withColumn("window", F.floor(F.col("timestamp") / F.lit(width_s)).cast("bigint"))


def host_window_stats(conns: DataFrame, width_s: int = WINDOW_S) -> DataFrame:
    """Per (ip_src, window): connections, distinct destinations and ports, mean first-frame size.

    NULL keys form their own groups, a NULL destination or port counts as one
    distinct value, and one missing frame length makes the mean missing.
    """
    return (with_window(conns, width_s).groupBy("ip_src", "window")
            .agg(F.count(F.lit(1)).alias("conn_count"),
                 F.count_distinct(F.struct("ip_dst")).alias("unique_dst"),
                 F.count_distinct(F.struct("tcp_dstport")).alias("unique_ports"),
                 F.when(F.count("frame_len") == F.count(F.lit(1)), F.avg("frame_len")).alias("mean_pkt_size"))
            .select("ip_src", "window", F.col("conn_count").cast("bigint"),
                    F.col("unique_dst").cast("bigint"), F.col("unique_ports").cast("bigint"),
                    "mean_pkt_size"))


def host_window_join(conns: DataFrame, width_s: int = WINDOW_S) -> DataFrame:
    """Each connection with its (ip_src, window) statistics; NULL keys match NULL keys.

    The statistics have one row per group, so the join is one-to-one per
    connection; a struct key makes NULLs match without an expression join.
    """
    stats = (host_window_stats(conns, width_s)
             .withColumn("_k", F.struct("ip_src", "window")).drop("ip_src", "window"))
    return (with_window(conns, width_s).withColumn("_k", F.struct("ip_src", "window"))
            .join(stats, "_k", "left").drop("_k"))


def host_iat(conns: DataFrame, slice_s: int = HOST_SLICE_S) -> DataFrame:
    """Add ``iat`` (seconds since the source's previous connection) and the source's ``iat_cv``.

    Order per source: timestamp (missing first), then conn_id. ``iat_cv`` =
    sample sd / (mean + 1e-6) over the source's gaps, NULL with fewer than two.
    """
    return (gaps(conns, ["ip_src"], "timestamp", ["conn_id"], slice_width=slice_s)
            .withColumnRenamed("gap", "iat")
            .withColumn("iat_cv", F.col("gap_sd") / (F.col("gap_mean") + F.lit(IAT_CV_EPSILON)))
            .drop("gap_mean", "gap_sd"))


def approx_unique_dst(conns: DataFrame, width_s: int = WINDOW_S, rsd: float = 0.01) -> DataFrame:
    """Per (ip_src, window): exact connections and a HyperLogLog++ estimate of distinct destinations.

    One partial aggregation with fixed-size sketches per group; ``rsd`` is the
    target relative standard deviation.
    """
    return (with_window(conns, width_s).groupBy("ip_src", "window")
            .agg(F.count(F.lit(1)).cast("bigint").alias("conn_count"),
                 F.approx_count_distinct("ip_dst", rsd).cast("bigint").alias("unique_dst_approx")))


def enhanced_features(conns: DataFrame, width_s: int = WINDOW_S) -> DataFrame:
    """Direction ratios, host-window statistics and host inter-arrival features on each connection.

    The chain of the enhanced feature pipeline before filling and splitting:
    ratios (per row) -> (ip_src, window) statistics joined back -> per-host gaps
    and their variation.
    """
    with_ratios = direction_ratios(conns)
    windows = host_window_join(with_ratios, width_s)
    return host_iat(windows)
