"""Cleaning: drop incomplete flows, fill gaps with medians, drop constant columns.

Statistics for all columns are computed in one aggregation each (never one
job per column). Exact medians are found by a search for the middle rank: quantile
sketches name values near it and counts tell on which side it lies, so no
column is sorted, copied or collected in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowforge.functions.parse import nan_to_null

REQUIRED = ("flow_start", "src_ip", "dst_ip")
NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)
INTEGER_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)

# Quantile sketch accuracy: the rank error is at most n / accuracy.
SKETCH_ACCURACY = 10_000


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def integer_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, INTEGER_TYPES)}


def nan_as_missing(df: DataFrame) -> DataFrame:
    """NaN and infinities in floating columns become NULL."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: nan_to_null(c) for c in floats}) if floats else df


def validity(flows: DataFrame) -> DataFrame:
    """Add ``reason`` (first failed rule: no_start, no_ip, bad_duration) and ``kept``."""
    c = F.col
    reason = (F.when(c("flow_start").isNull(), "no_start")
              .when(c("src_ip").isNull() | c("dst_ip").isNull(), "no_ip")
              .when(c("duration").isNull() | (c("duration") < 0), "bad_duration"))
    return flows.withColumn("reason", reason).withColumn("kept", F.col("reason").isNull())


def drop_incomplete(flows: DataFrame) -> DataFrame:
    """Keep flows with start time, both IPs, and a duration >= 0 (missing durations go)."""
    return flows.dropna(subset=list(REQUIRED)).where(F.col("duration") >= 0)


def _measure(df: DataFrame, measures: dict[str, list[Column]]) -> dict[str, Row]:
    """Aggregates of each column, all from one aggregation over ``df``."""
    if not measures:
        return {}
    names = {c: f"c{i}" for i, c in enumerate(measures)}
    row = df.agg(*[F.struct(*[m.alias(f"m{i}") for i, m in enumerate(found)]).alias(names[c])
                   for c, found in measures.items()]).first()
    return {c: row[name] for c, name in names.items()}


def _number(c: str) -> Column:
    return nan_to_null(F.col(f"`{c}`").cast("double"))


def _median_values(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, int]]:
    """Exact median and number of values of each column that has any.

    A step takes the values that a sketch puts next to the middle rank, counts how many lie
    below and at each, and goes on between the two that enclose the rank. With every step
    the values left shrink some thousand times, so a few steps do for any table.
    """
    df = df.select(*[_number(c).alias(c) for c in cols])
    value = {c: F.col(f"`{c}`") for c in cols}
    counts = {c: r[0] for c, r in _measure(df, {c: [F.count(value[c])] for c in cols}).items() if r[0]}
    left = {c: (None, None, 0, n) for c, n in counts.items()}  # above, below, values up to the first, values between
    middle, reach = {}, {}
    while left:
        sketches = {}
        for c, (low, high, under, n) in left.items():
            inside = (F.lit(True) if low is None else value[c] > low) & (F.lit(True) if high is None else value[c] < high)
            share = ((counts[c] + 1) // 2 - under - 0.5) / n
            steps = (-2, 2) if 4 * n > SKETCH_ACCURACY else (0,)
            near = [min(max(share + step / SKETCH_ACCURACY, 0.0), 1.0) for step in steps]
            sketches[c] = [F.percentile_approx(F.when(inside, value[c]), near, SKETCH_ACCURACY)]
        points = {c: sorted(set(r[0])) for c, r in _measure(df, sketches).items()}
        ranks = _measure(df, {c: [F.count_if(test) for x in found for test in (value[c] < x, value[c] <= x)]
                              for c, found in points.items()})
        for c, found in points.items():
            rank, (low, high, under, n) = (counts[c] + 1) // 2, left.pop(c)
            over = under + n
            for x, below, upto in zip(found, ranks[c][::2], ranks[c][1::2]):
                if below < rank <= upto:
                    middle[c], reach[c] = x, upto
                elif upto < rank:
                    low, under = x, upto
                elif below < over:
                    high, over = x, below
            if c not in middle:
                left[c] = (low, high, under, over - under)
    # With an even number of values the upper middle one may be the next greater value.
    split = {c: [F.min(F.when(value[c] > x, value[c]))] for c, x in middle.items() if reach[c] < counts[c] // 2 + 1}
    upper = middle | {c: r[0] for c, r in _measure(df, split).items()}
    return {c: ((middle[c] + upper[c]) / 2, n) for c, n in counts.items()}


def _median_table(df: DataFrame, medians: dict[str, tuple[float, int]]) -> DataFrame:
    rows = [(c, float(m), n) for c, (m, n) in medians.items()]
    return df.sparkSession.createDataFrame(rows, "column string, median double, n bigint")


def exact_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact median of the non-missing values of each column: ``(column, median, n)``; columns with no values get no row."""
    return _median_table(df, _median_values(df, cols))


def _sketched_values(df: DataFrame, cols: Sequence[str], accuracy: int) -> dict[str, tuple[float, int]]:
    found = _measure(df, {c: [F.percentile_approx(_number(c), 0.5, accuracy), F.count(_number(c))] for c in cols})
    return {c: (r[0], r[1]) for c, r in found.items() if r[1]}


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Approximate median per column from a quantile sketch: ``(column, median, n)``.

    The rank error is at most n / accuracy; one pass with partial aggregation.
    """
    return _median_table(df, _sketched_values(df, cols, accuracy))


def median_fill_values(df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True) -> DataFrame:
    """Per numeric column with a value: median, fill value (truncated for integer columns), gaps filled."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    ints, n_rows = integer_columns(df), df.count()
    medians = _median_values(df, cols) if exact else _sketched_values(df, cols, SKETCH_ACCURACY)
    rows = [(c, float(m), float(int(m)) if c in ints else float(m), n_rows - n) for c, (m, n) in medians.items()]
    return df.sparkSession.createDataFrame(rows, "column string, median double, fill_value double, n_filled bigint")


def fill_with(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Fill gaps of each column with its value, cast to the column's type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in fills.items()
                           if c in types})


def constant_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: ``is_constant`` after median filling.

    Filling with the median cannot change whether a column is constant, so the
    decision is one aggregate: some value, more than one row, and min = max.
    """
    df = nan_as_missing(df)
    cols = list(cols) if cols is not None else numeric_columns(df)
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.struct(F.count(c).alias("n"), F.min(c).cast("double").alias("lo"),
                              F.max(c).cast("double").alias("hi")).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return (stats.selectExpr("_rows", f"stack({len(cols)}, {stack}) as (column, s)")
            .select("column", ((F.col("s.n") > 0) & (F.col("_rows") > 1)
                               & (F.col("s.lo") == F.col("s.hi"))).alias("is_constant")))


def fill_zero(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing numeric values become 0; text columns stay as they are."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    return df.fillna(0, subset=cols)


def clean_flows(flows: DataFrame, exclude: Iterable[str] = (), protect: Iterable[str] = ()
                ) -> tuple[DataFrame, dict[str, float], list[str]]:
    """Drop incomplete flows, fill gaps with exact medians, drop constant numeric columns.

    Returns the cleaned flows, the fill values used and the dropped columns.
    ``exclude`` columns are neither filled nor dropped; ``protect`` ones are
    filled but never dropped. Medians are fitted only for columns with gaps. The input
    should be stored: this runs a few statistics jobs over it.
    """
    kept = nan_as_missing(drop_incomplete(flows))
    cols = numeric_columns(kept, exclude)
    n_rows = kept.count()
    spans = _measure(kept, {c: [F.count(f"`{c}`"), F.min(f"`{c}`"), F.max(f"`{c}`")] for c in cols})
    gaps = [c for c, (n, _, _) in spans.items() if 0 < n < n_rows]
    fills = {r["column"]: r["fill_value"] for r in median_fill_values(kept, gaps).collect()}
    # Filling with the median does not change whether a column is constant.
    dropped = [c for c, (n, low, high) in spans.items() if n and n_rows > 1 and low == high and c not in set(protect)]
    return fill_with(kept, fills).drop(*dropped), fills, dropped


def fit_cleaning(flows: DataFrame, fitted_on: Column) -> tuple[dict[str, float], list[str]]:
    """``(fills, constant)`` from the rows where ``fitted_on`` holds: medians for the columns that have a gap in any row, and
    the numeric columns with one value."""
    cols = numeric_columns(flows)
    n_rows, n_fitted = flows.agg(F.count(F.lit(1)), F.count_if(fitted_on)).first()
    spans = _measure(flows, {c: [F.count(f"`{c}`"), F.min(F.when(fitted_on, F.col(f"`{c}`"))), F.max(F.when(fitted_on, F.col(f"`{c}`")))]
                             for c in cols})
    gaps = [c for c, (n, low, _) in spans.items() if n < n_rows and low is not None]
    fills = {r["column"]: r["fill_value"] for r in median_fill_values(flows.where(fitted_on), gaps).collect()}
    return fills, [c for c, (_, low, high) in spans.items() if low is not None and low == high and n_fitted > 1]
