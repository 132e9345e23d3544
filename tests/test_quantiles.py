"""Exact quantiles agree with NumPy, with coarse and fine sketches."""

import numpy as np
import pytest

from leakguard.operators.quantiles import (approx_quantiles, exact_quantiles,
                                           median_filled_quantiles)


def _frame(spark, values):
    rows = [(None if v is None else float(v), i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "x double, i long")


def _data(seed=7, n=5000):
    rng = np.random.default_rng(seed)
    vals = list(np.round(rng.lognormal(2, 1.5, n), 2))
    vals[::17] = [None] * len(vals[::17])      # missing values
    vals[::23] = [0.0] * len(vals[::23])       # a heavy repeated value
    return vals


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    vals = _data()
    got = exact_quantiles(_frame(spark, vals), ["x"], [0.25, 0.5, 0.75], accuracy)
    arr = np.array([v for v in vals if v is not None])
    for p in (0.25, 0.5, 0.75):
        assert got["x"]["values"][p] == pytest.approx(np.quantile(arr, p), rel=1e-12)
    assert got["x"]["n"] == len(arr)


@pytest.mark.parametrize("accuracy", [100, 10_000])
def test_median_filled_quartiles_match_numpy(spark, accuracy):
    vals = _data(seed=11)
    got = median_filled_quantiles(_frame(spark, vals), ["x"], [0.25, 0.75], accuracy)
    arr = np.array([v for v in vals if v is not None])
    med = np.median(arr)
    filled = np.array([med if v is None else v for v in vals])
    assert got["x"]["median"] == pytest.approx(med, rel=1e-12)
    for p in (0.25, 0.75):
        assert got["x"]["values"][p] == pytest.approx(np.quantile(filled, p), rel=1e-12)


def test_small_known_case(spark):
    got = median_filled_quantiles(_frame(spark, [1, 2, 3, 10, None]), ["x"], [0.25, 0.75])
    assert got["x"]["median"] == 2.5
    assert got["x"]["values"][0.25] == 2.0 and got["x"]["values"][0.75] == 3.0


def test_all_missing_column_is_dropped(spark):
    assert exact_quantiles(_frame(spark, [None, None]), ["x"], [0.5]) == {}


def test_approx_quantiles_rank_error(spark):
    vals = _data(seed=3)
    arr = np.sort(np.array([v for v in vals if v is not None]))
    n = len(arr)
    row = approx_quantiles(_frame(spark, vals), ["x"], [0.25, 0.5, 0.75]).collect()[0]
    for i, p in enumerate((0.25, 0.5, 0.75)):
        v = row[f"q{i}"]
        assert v in set(arr)
        assert (arr < v).sum() <= p * n + 0.001 * n
        assert (arr <= v).sum() >= p * n - 0.001 * n


def test_a_missed_bracket_is_found_again(spark, monkeypatch):
    from leakguard.operators import quantiles
    vals = spark.range(5000).selectExpr("cast(id as double) AS x")

    real, calls = quantiles._intervals, []

    def misplaced(*args):
        calls.append(args)
        return {"x": [(0.0, 1.0)]} if len(calls) == 1 else real(*args)

    monkeypatch.setattr(quantiles, "_intervals", misplaced)
    got = quantiles.exact_ranks(vals, {"x": [1, 2500, 4999]}, {"x": 5000}, accuracy=100)
    assert got == {"x": {1: 1.0, 2500: 2500.0, 4999: 4999.0}} and len(calls) == 2
