import math

import numpy as np
import pytest

from starmart.llm.embedding_whitening import whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, component string"


def made_up_vectors(n=700, width=20, seed=1):
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(n, width)) @ (rng.normal(size=(width, width)) * np.logspace(1, -1.5, width))
    return (mixed + rng.normal(size=width) * 5).astype(np.float32)


def expected(vectors):
    """Components by plain eigenvectors of the covariance, and exact deviations."""
    x = np.floor(64 * vectors.astype(np.float64)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, parts = np.linalg.eigh(np.cov((fit - sums / n).T, bias=True))
    white = (x - sums / n) @ parts[:, ::-1] / np.sqrt(values[::-1])
    far = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    return n, white, far, values[::-1] / values.sum()


def test_equals_plain_eigenvectors(spark):
    vectors = made_up_vectors()
    rows = [(i, v.tolist(), "c") for i, v in enumerate(vectors)] + [(9000 + i, vectors[3].tolist(), "c") for i in range(300)]
    bad = [None, [], [None] * 20, [math.nan] + [0.0] * 19, [math.inf] * 20, [1.0] * 3]
    rows += [(10_000 + i, v, None) for i, v in enumerate(bad)]
    got = whitened_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    n, white, far, share = expected(vectors)
    assert len(got) == 1000 * 16 and {r.n for r in got} == {n}
    table = np.zeros((700, 16))
    for r in got:
        i = r.vec_id if r.vec_id < 700 else 3
        table[i, r.component - 1] = r.whitened
        assert r.deviation == far[i] and r.explained == pytest.approx(share[r.component - 1], rel=1e-9)
        assert r.identity_error < 1e-9
    signs = np.sign((table * white[:, :16]).sum(axis=0))
    assert np.abs(table * signs - white[:, :16]).max() < 1e-8


def test_directions_without_variance(spark):
    """Made-up vectors whose last entries are constant or copies of the first."""
    base = made_up_vectors(60, 4)
    vectors = np.column_stack([base, np.ones(60), base[:, 0]])
    got = whitened_embeddings(spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert len(got) == 360
    assert all((r.whitened is None) == (r.component > 4) for r in got)
    assert max(r.identity_error for r in got) < 1e-9


def test_one_vector_and_no_rows(spark):
    one = spark.createDataFrame([(1, [0.5, 0.25], ""), (1, [0.5, 0.25], ""), (None, None, None)], SCHEMA)
    assert [(r.n, r.deviation, r.whitened) for r in whitened_embeddings(one).collect()] == [(1, 0, None)] * 4
    assert whitened_embeddings(one.limit(0)).collect() == []
