"""Idle-timeout sessions and previous-event gaps, without a hot-key bottleneck.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every event of a key to
one task, and one flood conversation can hold a large share of all packets.
Here each key is first cut into fixed time slices: gaps, session starts and
running counts are computed per (key, slice) in parallel, then a small
per-slice summary (first and last time, starts) is stitched in key order to
carry gaps and session numbers across slice edges. A slice that still holds
many events of one key, such as a minute of a flood, is cut further: a seeded
choice of about one event in ``SLICE_ROWS`` gives the cuts, so pieces have about
that many events however they lie in time. The result equals the single-window
definition:

* order within a key: time (missing first), then the tie-break columns;
* ``delta`` = time since the previous event of the key (NULL for the first, or
  if either time is missing);
* an event starts a session if ``delta`` is NULL or strictly above the timeout;
* ``session_no`` = running count of starts, from 1.

Keys may contain NULLs: the key columns are packed into one struct, which is
never NULL and whose NULL fields match each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowforge.session import cut_lineage

# Slice number for events without a time: they sort before every timed event.
NO_TIME_SLICE = -(2 ** 62)

# Events of one key that a task should order at a time.
SLICE_ROWS = 500_000
# Cuts of busy slices that are broadcast (about 10 MB); more are joined by shuffle.
BROADCAST_CUTS = 100_000

_KEY = "_key"
_SLICE = "_slice"
_PIECE = "_piece"
_PLACE = [_KEY, _SLICE, _PIECE]


def _slice_of(ts: Column, slice_width: int) -> Column:
    return F.coalesce(F.floor(ts / F.lit(slice_width)).cast("bigint"), F.lit(NO_TIME_SLICE))


def _with_slice(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str | Column], slice_width: int,
                slice_rows: int) -> DataFrame:
    """Add the key as one struct, the time slice and the piece of the slice that each event belongs to.

    Finding the cuts is a narrow pass over the events that keeps one in ``slice_rows`` before its shuffle. Events that
    are equal in time and all tie-break columns stay in one piece.
    """
    df = (df.withColumn(_KEY, F.struct(*keys))
          .withColumn(_SLICE, _slice_of(F.col(ts), slice_width)))
    order = F.struct(F.col(ts), *tiebreak)
    cuts = (df.where(F.pmod(F.xxhash64(order), F.lit(slice_rows)) == 0)
            .groupBy(_KEY, _SLICE).agg(F.collect_set(order).alias("_cuts"))
            .where(F.size("_cuts") > 1))
    n_cuts = cuts.agg(F.sum(F.size("_cuts"))).first()[0]
    if not n_cuts:
        return df.withColumn(_PIECE, F.lit(0))
    cuts = cut_lineage(cuts)
    cuts = F.broadcast(cuts) if n_cuts <= BROADCAST_CUTS else cuts
    earlier = F.size(F.filter("_cuts", lambda cut: cut <= order))
    return (df.join(cuts, [_KEY, _SLICE], "left")
            .withColumn(_PIECE, F.when(F.col("_cuts").isNull(), 0).otherwise(earlier)).drop("_cuts"))


def gaps(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str | Column], slice_width: int,
         slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add ``gap``, the time since the previous event of the same key, and ``gap_mean`` and ``gap_sd`` over the key's gaps.

    Order: ``ts`` (missing first), then the tie-break columns. Each piece of a key is summarised by its first and
    last time and the count, mean and squared deviations of the gaps inside it. Merging these summaries in order
    gives the gaps between pieces and the key's statistics, so the events are neither ordered nor grouped again.
    """
    df = _with_slice(df, keys, ts, tiebreak, slice_width, slice_rows)
    w = Window.partitionBy(*_PLACE).orderBy(F.col(ts).asc_nulls_first(), *tiebreak)
    local = (df.withColumn("_gap", F.col(ts) - F.lag(ts).over(w))
             .withColumn("_rn", F.row_number().over(w)))
    by_order, whole = Window.partitionBy(_KEY).orderBy(_SLICE, _PIECE), Window.partitionBy(_KEY)
    n, mean, head = F.col("_n"), F.col("_mean"), F.col("_head_gap")
    edges = (local.groupBy(*_PLACE)
             .agg(F.min(ts).alias("_first_ts"), F.max(ts).alias("_last_ts"), F.count("_gap").alias("_n"),
                  F.coalesce(F.avg("_gap"), F.lit(0.0)).alias("_mean"),
                  F.coalesce(F.var_pop("_gap") * F.count("_gap"), F.lit(0.0)).alias("_squares"))
             .withColumn("_head_gap", F.col("_first_ts") - F.lag("_last_ts").over(by_order))
             .withColumn("_all", F.sum(n + head.isNotNull().cast("int")).over(whole))
             .withColumn("gap_mean", F.sum(n * mean + F.coalesce(head, F.lit(0))).over(whole) / F.nullif("_all", F.lit(0))))
    off = F.col("_squares") + n * F.pow(mean - F.col("gap_mean"), 2) + F.coalesce(F.pow(head - F.col("gap_mean"), 2), F.lit(0.0))
    edges = (edges.withColumn("gap_sd", F.when(F.col("_all") > 1, F.sqrt(F.sum(off).over(whole) / (F.col("_all") - 1))))
             .select(*_PLACE, "_head_gap", "gap_mean", "gap_sd"))
    return (local.join(edges, _PLACE, "inner")
            .withColumn("gap", F.when(F.col("_rn") == 1, F.col("_head_gap")).otherwise(F.col("_gap")))
            .drop("_gap", "_rn", "_head_gap", *_PLACE))


def sessionize(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str],
               timeout: int, slice_width: int, delta_col: str = "delta",
               start_col: str = "is_start", session_col: str = "session_no", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add ``delta`` (unit of ``ts``), ``is_start`` and ``session_no`` per key.

    ``timeout`` and ``slice_width`` are in the unit of ``ts``. Every slice width
    and ``slice_rows`` gives the same result; smaller ones spread a hot key over more
    tasks at the price of a larger (still per-piece, not per-event) summary.
    """
    df = _with_slice(df, keys, ts, tiebreak, slice_width, slice_rows)
    w = Window.partitionBy(*_PLACE).orderBy(F.col(ts).asc_nulls_first(), *tiebreak)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (df.withColumn("_rn", F.row_number().over(w))
             .withColumn("_gap", F.col(ts) - F.lag(ts).over(w))
             .withColumn("_lstart", ((F.col("_rn") > 1)
                                     & (F.col("_gap").isNull() | (F.col("_gap") > timeout))).cast("int"))
             .withColumn("_lcum", F.sum("_lstart").over(running)))
    # Per piece: first and last time and the starts decided inside the slice. In slices far shorter than the timeout
    # only events without a time start a session, so the events are counted as they are read, not ordered again.
    if 2 * slice_width <= timeout:
        pieces, starts = df, F.when(F.max(ts).isNull(), F.count(F.lit(1)) - 1).otherwise(0)
    else:
        pieces, starts = local, F.sum("_lstart")
    edges = (pieces.groupBy(*_PLACE)
             .agg(F.min(ts).alias("_first_ts"), F.max(ts).alias("_last_ts"), starts.alias("_lstarts")))
    ws = Window.partitionBy(_KEY).orderBy(_SLICE, _PIECE)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    edges = (edges
             .withColumn("_head_gap", F.col("_first_ts") - F.lag("_last_ts").over(ws))
             .withColumn("_head_start", (F.col("_head_gap").isNull()
                                         | (F.col("_head_gap") > timeout)).cast("int"))
             .withColumn("_offset", F.coalesce(
                 F.sum(F.col("_lstarts") + F.col("_head_start")).over(before), F.lit(0)))
             .select(*_PLACE, "_head_gap", "_head_start", "_offset"))
    first = F.col("_rn") == 1
    return (local.join(edges, _PLACE, "inner")
            .withColumn(delta_col, F.when(first, F.col("_head_gap")).otherwise(F.col("_gap")))
            .withColumn(start_col, F.when(first, F.col("_head_start") == 1)
                        .otherwise(F.col("_lstart") == 1))
            .withColumn(session_col,
                        (F.col("_offset") + F.col("_head_start") + F.col("_lcum")).cast("bigint"))
            .drop("_rn", "_gap", "_lstart", "_lcum", "_head_gap", "_head_start", "_offset",
                  *_PLACE))
