"""Whitening against exact arithmetic and numpy, with clustered and vanishing eigenvalues."""

from __future__ import annotations

import math

import numpy as np
import pytest

from crossbar.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize("gap", [1.0, 1e-5, 1e-9, 0.0])
def test_refinement_reaches_double_precision(gap):
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    true = np.concatenate([[9, 9 - gap, 9 - 2 * gap], np.linspace(5, 0.1, 30), np.full(7, 1e-3)])
    a = q * true @ q.T
    a = (a + a.T) / 2
    values, vectors = whitening.refined_eigenvectors(a)
    assert np.allclose(values, np.sort(true)[::-1], atol=1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-13
    assert np.abs(a @ vectors - vectors * values).max() < 1e-13


def test_whitening_of_odd_rows(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(300, 6)) * [1, 0.5, 0.4, 0.3, 0.2, 0.1]).astype("float32").tolist()
    good += good[:50] * 3 + [[-0.0, 0.0, 0.1, 0.1, 0.1, 0.1]]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5]
    rows = [(i, v, "x") for i, v in enumerate(good + odd)] + [(None, good[0], None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = whitening.whiten(df, whitening.fit_whitening(df)).collect()

    x = np.array([[math.floor(256 * c) for c in v] for v in good + [good[0]]])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(x) and {r["n"] for r in got} == {n}
    by_id = {i: v for i, v in zip([*range(len(good)), None], x)}
    signs = {}
    for r in sorted(got, key=lambda r: -abs(r["whitened"])):
        row, k = by_id[r["vec_id"]], r["component"]
        want = (row - sums / n) @ vectors[:, -k] / math.sqrt(values[-k])
        assert abs(abs(want) - abs(r["whitened"])) < 1e-10
        if abs(want) > 1e-6:
            assert signs.setdefault(k, want * r["whitened"] > 0) == (want * r["whitened"] > 0)
        assert r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums))
        assert abs(r["explained"] - values[-k] / values.sum()) < 1e-12 and r["identity_error"] < 1e-9


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, [0.5, 0.25], None), (2, [0.5, 0.25], None)], SCHEMA)
    got = whitening.whiten(df, whitening.fit_whitening(df)).collect()
    assert [(r["n"], r["deviation"], r["whitened"]) for r in got] == [(1, 0, None)] * 4
    for rows in ([], [(1, None, "x")]):
        none = spark.createDataFrame(rows, SCHEMA)
        assert whitening.whiten(none, whitening.fit_whitening(none)).count() == 0


def test_large_entries_stay_exact(spark):
    rows = [(i, [60000.0 * (-1) ** i, float(i)], None) for i in range(40)]
    df = spark.createDataFrame(rows, SCHEMA)
    model = whitening.fit_whitening(df)
    assert model.sums == [0, 256 * sum(range(40))] and model.identity_error < 1e-9
