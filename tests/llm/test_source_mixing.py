import random
from collections import defaultdict

import numpy as np
import pytest

from starmart.llm.source_mixing import mixed, mixed_copies, settle


def targets(sizes):
    """Targets by repeated sharing, as stated."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, full, out = 1.5 * sum(sizes.values()), set(), {}
    while True:
        open_ = sum(w for s, w in weight.items() if s not in full)
        out = {s: 2 * sizes[s] if s in full else left * weight[s] / open_ for s in names}
        above = {s for s in names if s not in full and out[s] > 2 * sizes[s]}
        if not above:
            return out
        full |= above
        left -= sum(2 * sizes[s] for s in above)


def rows():
    rng = random.Random(1)
    names = ["a", "B", "é", "", None, "big"]
    out = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 40, 41, 300])), rng.choice(names[:5]), "x") for i in range(500)]
    out += [(1000 + i, " w\t" * rng.randrange(200), "big", "x") for i in range(1500)]
    return out + [(None, None, None, None), (7, "twice", "a", "x"), (7, "twice", "a", "x"), (9999, "w " * 20_000, "big", "x")]


def test_targets_are_met_and_runs_agree(spark):
    data = rows()
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, size string")
    got = mixed_copies(docs.repartition(5)).collect()
    assert len(got) == len(data)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.copies in (0, 1, 2)
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    expected = targets(sizes)
    for r in got:
        assert r.target == pytest.approx(expected[r.source]) and r.source_size == sizes[r.source]
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= (20_000 if s == "big" else 320)
    again = mixed_copies(docs.repartition(2)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))

    out = mixed(docs)
    assert out.columns == docs.columns
    assert out.count() == sum(r.copies for r in got)


def test_rounding_keeps_sum_and_mean():
    rng = np.random.default_rng(0)
    share = rng.random(41)
    total = np.zeros(41)
    for _ in range(4000):
        out, left = settle(share, rng.integers(0, 2 ** 63, 41).astype(np.uint64))
        assert out.sum() == pytest.approx(share.sum())
        assert all(x in (0, 1) for i, x in enumerate(out) if i != left)
        total += out
    assert np.abs(total / 4000 - share).max() < 0.05


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixed_copies(docs).collect() == [] == mixed(docs).collect()
