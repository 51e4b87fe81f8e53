"""Exact percentiles against numpy, with groups spread over many range partitions."""

from __future__ import annotations

import numpy as np
import pytest

from tripflow.operators.quantiles import exact_median, exact_percentiles


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_percentiles_match_numpy_linear(spark, partitions):
    rng = np.random.default_rng(5)
    groups = rng.choice(["a", "b", "c", None], size=3000, p=[0.6, 0.25, 0.1, 0.05])
    values = np.round(rng.exponential(10, size=3000), 1)  # many repeated values
    values[::97] = np.nan
    rows = [(g, None if i % 89 == 0 else float(v)) for i, (g, v) in enumerate(zip(groups, values))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p0": 0.0, "p100": 1.0}, partitions=partitions).collect()}
    for g in ["a", "b", "c", None]:
        vs = np.array([v for gg, v in rows if gg == g and v is not None])
        vs = np.sort(vs)  # NaN sorts last, as in Spark
        assert got[g].n == len(vs)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p0", 0.0), ("p100", 1.0)):
            pos = p * (len(vs) - 1)
            lo, hi = int(np.floor(pos)), int(np.ceil(pos))
            want = vs[lo] + (vs[hi] - vs[lo]) * (pos - lo)
            if np.isnan(want):
                assert np.isnan(got[g][name])
            else:
                assert got[g][name] == pytest.approx(want)


def test_median_of_one_value_and_of_nothing(spark):
    one = spark.createDataFrame([(4.0,)], "v double")
    assert exact_median(one, "v").first()["median"] == 4.0
    empty = spark.createDataFrame([], "v double")
    assert exact_median(empty, "v").count() == 0


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_running_totals_match_cumulative_sums(spark, groups):
    from tripflow.operators.quantiles import running_totals

    rng = np.random.default_rng(8)
    rows = [("a" if i % 3 else "b", int(k), int(c)) for i, (k, c) in enumerate(zip(rng.permutation(300), rng.integers(1, 50, 300)))]
    df = spark.createDataFrame(rows, "g string, k bigint, c bigint")
    got = {(r.g, r.k): (r._end, r._n) for r in running_totals(df, groups, "k", "c", partitions=7).collect()}
    for g, k, _ in rows:
        same = [r for r in rows if not groups or r[0] == g]
        end = sum(c for _, kk, c in same if kk <= k)
        assert got[(g, k)] == (end, sum(c for *_, c in same))
