"""Whitened embeddings against numpy's own decomposition, and the solver on awkward matrices."""

import math

import numpy as np
import pytest

from caseflow.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def _expected(rows):
    usable = [(i, v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(256 * float(np.float32(c))) for c in v] for _, v in usable])
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    n, sums = len(fit), fit.sum(axis=0)
    return [i for i, _ in usable], x, n, sums, values[::-1], vectors[:, ::-1]


def test_rows_match_a_full_decomposition(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=6) * [3, 2, 1, .5, .2, .1]).tolist()) for i in range(200)]
    rows += [(1000 + i, rows[0][1]) for i in range(100)]  # a vector that a third of the rows share
    rows += [(7, rows[7][1]), (None, rows[2][1]), (2000, None), (2001, [1.0, None] + 4 * [0.0]),
             (2002, [math.nan] * 6), (2003, [math.inf] + 5 * [0.0]), (2004, [1e30] + 5 * [0.0]), (2005, []), (2006, [1.0, 2.0])]
    got = whiten(spark.createDataFrame([(i, v, "other") for i, v in rows], SCHEMA)).toPandas()
    ids, x, n, sums, values, vectors = _expected([r for r in rows if r[0] not in (2004, 2006)])
    assert len(got) == 4 * len(ids)
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9
    key = {i: row for i, row in zip(ids, x) if i is not None}
    for component in range(1, 5):
        part = got[(got.component == component) & got.vec_id.notna()]
        wanted = np.array([(key[i] - sums / n) @ vectors[:, component - 1] for i in part.vec_id]) / math.sqrt(values[component - 1])
        sign = np.sign(wanted[0] * part.whitened.iloc[0])
        assert np.allclose(sign * part.whitened, wanted, atol=1e-9)
        assert np.allclose(part.explained, values[component - 1] / values.sum())
        assert part.deviation.tolist() == [int(((n * key[i] - sums) ** 2).sum()) for i in part.vec_id]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_project_without_variance(spark, rows):
    assert whiten(spark.createDataFrame([(i, v, "") for i, v in rows], SCHEMA)).count() == 0


def test_fewer_components_than_asked_for(spark):
    rows = [(i, [float(i), 2.0 * i, 1.0], "") for i in range(9)]
    assert {r.component for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {1}


def test_deviation_that_no_long_holds_is_null(spark):
    rows = [(i, [2.0 ** 40 * i, 1.0], "") for i in range(4)]
    assert {r.deviation for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 1], [1, 1, 1, 1, 1], [1, 1 + 1e-12, 1 - 1e-12, 0, 0], [1e200, 1e199, 1, 0, 0], [3, 2, 1, 1e-9, 0]])
def test_eigenvectors_of_clustered_values(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenvectors(matrix, 4)
    scale = max(values)
    assert np.allclose(found / scale, sorted(np.array(values) / scale, reverse=True)[:4], atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-13)
    assert np.allclose(matrix / scale @ vectors, vectors * (found / scale), atol=1e-13)
