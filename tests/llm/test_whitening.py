"""Whitening against plain arithmetic.  All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaic.llm import whitening


def orthogonal(rng, size):
    q = np.linalg.qr(rng.normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(4):
        q = q @ (1.5 * np.eye(size, dtype=np.longdouble) - q.T @ q / 2)
    return q


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 2, 40),
        [3, 1 + 2e-9, 1 + 1e-9, 1, 0.5, 0.5 - 1e-13, 0.1, 0],
        [1, 1, 1, 0.5],
        [5, 1e-7, 5e-8, 1e-8],
    ],
)
def test_close_eigenvalues_get_exact_vectors(values):
    values = np.sort(np.array(values, np.longdouble))[::-1]
    q = orthogonal(np.random.default_rng(1), len(values))
    matrix = q @ np.diag(values) @ q.T
    found, x = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - values).max() < 1e-17 * len(values)
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-17
    assert np.abs(matrix @ x - x * found).max() < 1e-17
    for k in range(len(values)):
        gap = np.abs(np.delete(values, k) - values[k]).min()
        if gap > 1e-14:
            assert np.abs(x[:, k] - q[:, k] * np.sign(x[:, k] @ q[:, k])).max() < 1e-17 / min(gap, 0.1)


def test_whitened_vectors_match_plain_arithmetic(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 6)) * [3, 1, 1, 0.5, 0.2, 0] + 50).tolist()
    vectors += [vectors[0]] * 150
    rows = list(enumerate(vectors)) + [(None, vectors[1]), (1, vectors[2])]
    odd = [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("size", F.lit("clash")).withColumn("total", F.lit("clash"))
    model = whitening.fit(df, components=8)
    got = whitening.whiten(df, model).collect()

    x = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    n, total = len(x), x.sum(0)
    assert {r.n for r in got} == {n} and len(got) == 5 * n  # the last dimension never varies
    exact = [sum((n * int(a) - int(b)) ** 2 for a, b in zip(v, total)) for v in x]
    assert sorted(r.deviation for r in got if r.component == 1) == sorted(exact)

    centred = x - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:5]
    expected = centred @ directions[:, order] / np.sqrt(values[order])
    by_id = {(r.id, r.component): r for r in got}
    for k in range(2, len(vectors)):
        for c in range(5):
            r, sign = by_id[k, c + 1], np.sign(by_id[5, c + 1].whitened * expected[5, c])
            assert r.whitened == pytest.approx(sign * expected[k, c], abs=1e-9)
            assert r.explained == pytest.approx(values[order[c]] / values.sum(), rel=1e-12)
    assert whitening.identity_error(df, model) < 1e-10


def test_large_components_stay_exact():
    rows = np.random.default_rng(3).integers(-(2**30), 2**30, (50, 3))
    total = sum(part.astype(object) for part in whitening.products(rows))
    assert (total == rows.astype(object).T @ rows.astype(object)).all()
    model = whitening.Whitening(3, 64, 50, np.zeros(3, np.int64), rows.sum(0).tolist(), np.eye(3), np.ones(3))
    exact = [sum((50 * int(a) - int(b)) ** 2 for a, b in zip(r, rows.sum(0))) for r in rows]
    assert model.deviations(rows).tolist() == [min(2**63 - 1, e) for e in exact]


def test_no_variance_means_no_components(spark):
    df = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(3)], "vec_id long, embedding array<float>")
    assert whitening.fit(df) is None and whitening.fit(df.limit(1)) is None and whitening.fit(df.limit(0)) is None
