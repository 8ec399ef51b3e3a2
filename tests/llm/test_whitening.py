import math

import numpy as np
import pytest

from mdflow.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in vectors], SCHEMA)


def plain_whitening(vectors, components=4):
    """{vec_id: (deviation, whitened)} from all eigenvectors of the full covariance, and shares of the variance."""
    steps = {i: np.array([math.floor(256 * float(np.float32(c))) for c in v]) for i, v in vectors}
    fit = np.unique(np.array(list(steps.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, turned = np.linalg.eigh(centred.T @ centred / n)
    values, turned = values[::-1][:components], turned[:, ::-1][:, :components]
    return {i: (int(((n * x - sums) ** 2).sum()), (x - sums / n) @ turned / np.sqrt(values)) for i, x in steps.items()}, values / np.trace(centred.T @ centred / n)


@pytest.mark.parametrize("dims", [5, 90])
def test_components_match_the_full_covariance(spark, dims):
    rng = np.random.default_rng(dims)
    vectors = [(i, (rng.normal(size=dims) * np.linspace(1, 2, dims)).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[7][1]) for i in range(100)]  # copies weigh no more than one
    odd = [(900, None), (901, []), (902, [float("nan")] * dims), (903, [None] + [1.0] * (dims - 1)), (904, [math.inf] * dims), (905, [1.0] * (dims + 1))]
    got = whiten(table(spark, vectors + odd)).collect()
    expected, explained = plain_whitening(vectors)
    assert {r.vec_id for r in got} == expected.keys() and len(got) == 4 * len(vectors)
    whitened = np.array([r.whitened for r in sorted(got)]).reshape(-1, 4)
    plain = np.array([expected[i][1] for i in sorted(expected)])
    assert np.allclose(whitened * np.sign((whitened * plain).sum(axis=0)), plain, atol=1e-9)
    assert all(r.deviation == expected[r.vec_id][0] and r.n == 300 and r.identity_error < 1e-9 for r in got)
    assert all(abs(r.explained / explained[r.component - 1] - 1) < 1e-9 for r in got)


def test_large_entries_stay_exact(spark):
    vectors = [(1, [2.0 ** 40, 0.0]), (2, [0.0, 1.0]), (3, [2.0 ** 20, 3.0])]
    rows = {(r.vec_id, r.component): r.deviation for r in whiten(table(spark, vectors)).collect()}
    assert rows[1, 1] is None  # beyond 64 bits
    small = {r.vec_id: r.deviation for r in whiten(table(spark, [(1, [2.0 ** 16, 0.0]), *vectors[1:]])).collect()}
    assert small == {i: d for i, (d, _) in plain_whitening([(1, [2.0 ** 16, 0.0]), *vectors[1:]], 2)[0].items()}


def test_fewer_components_than_asked(spark):
    line = [(i, [float(i), 2.0 * i, 0.0]) for i in range(5)]
    assert {r.component for r in whiten(table(spark, line)).collect()} == {1}
    for same in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(table(spark, same)).count() == 0
