"""Whitening: exact products against plain integers, and the covariance of what comes out."""

import numpy as np
import pytest

from palletwise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


@pytest.mark.parametrize("largest", [0, 1, 37, 2**20, 2**61])
def test_plane_products_are_exact(largest):
    random = np.random.default_rng(3)
    rows = random.integers(-largest, largest + 1, (131, 5))
    whole = rows.astype(object)
    assert (whitening.plane_products(rows) == whole.T @ whole).all()


def test_result_is_white_and_exact(spark):
    random = np.random.default_rng(8)
    good = (random.normal(size=(500, 6)) @ random.normal(size=(6, 6)) + 5).astype(np.float32)
    good[7] = good[9] = good[11]
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(good)]
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [-1e30] * 6]
    table = spark.createDataFrame(rows + [(1000 + i, v, 1, "x") for i, v in enumerate(odd)], SCHEMA).repartition(5)
    got = whitening.whitened(table, components=4).collect()
    x = np.floor(good.astype(float) * 64).astype(int)
    away = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert len(got) == 500 * 4 and {(r.vec_id, int(r.deviation)) for r in got} == set(enumerate(away.tolist()))
    values = np.zeros((500, 4))
    for r in got:
        values[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 500 and r.identity_error < 1e-9
    assert np.abs(values.T @ values / 500 - np.eye(4)).max() < 1e-9 and np.abs(values.mean(0)).max() < 1e-9
    spectrum = np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1]
    assert [next(r.explained for r in got if r.component == k + 1) for k in range(4)] == pytest.approx(spectrum[:4] / spectrum.sum())


def test_tables_without_variance(spark):
    assert whitening.whitened(spark.createDataFrame([], SCHEMA)).collect() == []
    same = spark.createDataFrame([(i, [1.5, 2.5], 1, "x") for i in range(3)], SCHEMA)
    assert whitening.whitened(same).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0, float(i)], 1, "x") for i in range(4)], SCHEMA)
    assert sorted({r.component for r in whitening.whitened(line).collect()}) == [1]


def test_huge_entries_stay_exact(spark):
    table = spark.createDataFrame([(1, [2.0**55, 0.0], 1, "x"), (2, [0.0, 1.0], 1, "x")], SCHEMA)
    got = whitening.whitened(table).collect()
    assert {r.deviation for r in got} == {str(2**122 + 64**2)}
