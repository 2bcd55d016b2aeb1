"""Rolling source counts from summaries, and feature selection, against plain computations."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from flowforge.operators import reach, selection
from flowforge.plans.flow_batch import feature_selection
from flowforge.plans.flow_records import rolling_target_sources


def _last_hour(records: pd.DataFrame, minutes: int = 60) -> dict:
    """Exact flows and sources per (daddr, minute)."""
    r = records[records["stime"].notna() & records["daddr"].fillna("").str.strip().ne("")].copy()
    r["minute"] = (r["stime"] // 60).astype(int)
    r["saddr"] = r["saddr"].where(r["saddr"].fillna("").str.strip().ne(""))
    exact = {}
    for host, rows in r.groupby("daddr"):
        at, sources = rows["minute"].to_numpy(), rows["saddr"].to_numpy()
        for m in set(at):
            inside = (at <= m) & (at > m - minutes)
            exact[host, m] = (int(inside.sum()), len({s for s in sources[inside] if isinstance(s, str)}))
    return exact


def _check(rows, exact):
    got = {(r["daddr"], r["minute"]): r for r in rows}
    assert got.keys() == exact.keys()
    far = 0
    for key, (flows, sources) in exact.items():
        assert got[key][2] == flows
        error = abs(got[key][3] - sources)
        assert error <= math.ceil(0.15 * sources)
        far += error > math.ceil(0.05 * sources)
    assert far <= 0.01 * len(exact)


def test_rolling_sources_of_the_flow_records(spark, sf0001):
    records = pd.read_parquet(f"{sf0001}/flow_records.parquet", columns=["stime", "saddr", "daddr"])
    _check(rolling_target_sources(spark, sf0001).collect(), _last_hour(records))


@pytest.mark.parametrize("minutes", [1, 7, 60])
def test_summaries_of_two_loads_answer_any_span(spark, minutes):
    rng = random.Random(minutes)
    rows = [(float(rng.choice([-90, 0, 59, 3600, 7199]) + rng.randrange(9000)), f"s{rng.randrange(300)}", rng.choice("ab")) for _ in range(3000)]
    rows += [(None, "s", "a"), (float("nan"), "s", "a"), (5.0, None, "only blanks"), (5.0, " ", "only blanks"), (5.0, "s", " "), (5.0, "s", None)]
    records = spark.createDataFrame(rows, "stime double, saddr string, daddr string")
    late = records.where("stime % 5 = 0")
    loads = reach.source_summaries(late).unionByName(reach.source_summaries(records.where("not (stime <=> null) and stime % 5 != 0")))
    got = reach.rolling_sources(reach.merge_summaries(loads), minutes).collect()
    exact = _last_hour(pd.DataFrame(rows, columns=["stime", "saddr", "daddr"]), minutes)
    _check(got, exact)
    assert [r["sources"] for r in got if r["daddr"] == "only blanks"] == [0]


def _auc(values, flags):
    hit, other = values[(flags == 1) & ~np.isnan(values)], values[(flags == 0) & ~np.isnan(values)]
    if not len(hit) or not len(other):
        return 0.5
    return ((hit[:, None] > other).sum() + 0.5 * (hit[:, None] == other).sum()) / (len(hit) * len(other))


def _expected(table: pd.DataFrame, cols, flag):
    flags = table[flag].to_numpy()
    auc = {c: _auc(table[c].to_numpy(float), flags) for c in cols}
    related = table[cols].astype(float).corr(min_periods=2).fillna(0.0)
    kept, out = [], {}
    for rank, c in enumerate(sorted(cols, key=lambda c: (-round(abs(2 * auc[c] - 1), 9), c)), 1):
        better = next((k for k in kept if abs(related.loc[c, k]) >= 0.95), None)
        out[c] = (pytest.approx(auc[c], abs=1e-12), rank, better is None, better)
        kept += [c] if better is None else []
    return out


def test_features_of_the_flow_table(spark, sf0001):
    table = pd.read_parquet(f"{sf0001}/flow_batch.parquet")
    got = {r["feature"]: tuple(r)[1:] for r in feature_selection(spark, sf0001).collect()}
    assert len(got) == 41
    assert got == _expected(table, list(got), "is_attack")


def test_features_with_gaps_ties_and_constants(spark):
    rng = np.random.default_rng(1)
    flag = rng.integers(0, 2, 400)
    x = np.round(rng.normal(size=400) + flag, 1)
    table = pd.DataFrame({"flag": flag, "x": x, "minus x": -3 * x, "gaps": np.where(rng.random(400) < 0.5, np.nan, x + rng.normal(size=400)),
                          "same": 7.0, "none": np.nan, "flagged only": np.where(flag == 1, x, np.nan)})
    cols = [c for c in table.columns if c != "flag"]
    df = spark.createDataFrame(table)
    got = {r["feature"]: tuple(r)[1:] for r in selection.select_features(df, cols, "flag").collect()}
    assert got == _expected(table, cols, "flag")
    assert got["none"][0] == got["flagged only"][0] == got["same"][0] == 0.5
    twice = {r["feature"]: tuple(r)[1:] for r in selection.select_features(df.union(df), cols, "flag").collect()}
    assert twice == {c: (pytest.approx(v[0]), *v[1:]) for c, v in got.items()}
    empty = selection.select_features(df.limit(0), cols, "flag").collect()
    assert [r["auc"] for r in empty] == [0.5] * len(cols)
