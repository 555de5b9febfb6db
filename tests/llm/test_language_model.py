import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm.blocks import REQUESTS, KeySpace, answered, packed, totalled
from starmart.llm.language_model import language_model_scores, mixture_weights


def tokens(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^ \t-\r]+", low) + ["</end>"]


def made_up_rows():
    """Made-up texts in which each word suggests the next one, and odd ones."""
    rng = random.Random(3)
    texts = [None, "", "One", "É é", "never seen words", "x" * 60_000, " ".join(["w1"] * 20_000)]
    for _ in range(400):
        word, out = rng.randrange(60), []
        for _ in range(rng.randrange(5, 60)):
            word = (word * 7 + rng.choice([1, 1, 1, 2, rng.randrange(60)])) % 60
            out.append(f"W{word}")
        texts.append(" ".join(out))
    return [(i, t, i % 5 == 4 if i != 9 else None) for i, t in enumerate(texts)]


def test_counts_and_held_out_accuracy(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, held boolean, `key` int").repartition(4)
    got = {r.doc_id: r for r in language_model_scores(docs, "held").collect()}
    count = Counter(t for _, text, held in rows if not held for t in tokens(text))
    n, v = sum(count.values()), len(count)
    for i, text, held in rows:
        r, own = got[i], tokens(text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (bool(held), len(own), sum(t in count for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[t] + 1) / (n + v + 1)) for t in own))
    held = [got[i] for i, _, h in rows if h and i > 6]
    # the next word is one of few, so held-out texts must be much likelier than by single words
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)


def test_weights_by_em_find_the_mixture():
    rng = np.random.default_rng(1)
    parts = rng.dirichlet([1, 1, 1], 5000)
    weight = np.array([0.6, 0.3, 0.1])
    chance = np.column_stack([np.full(5000, 3), parts[:, 0] / parts[:, 2], parts[:, 1] / parts[:, 2], parts @ weight * 1000])
    best = mixture_weights(chance, 300)[3]

    def likelihood(w):
        return (chance[:, 3] * np.log(chance[:, 1] * w[0] + chance[:, 2] * w[1] + w[2])).sum()

    assert best.sum() == pytest.approx(1)
    for other in rng.dirichlet([1, 1, 1], 300):
        assert likelihood(best) >= likelihood(other) - 1e-3 * abs(likelihood(other))


def test_without_training_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b", True), (1, "a b", True), (None, None, True)], "doc_id long, text string, held boolean")
    got = language_model_scores(docs, "held").collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(1, 0, 0), (3, 0, 0), (3, 0, 0)]
    assert all(math.isfinite(r.score) for r in got)
    assert language_model_scores(docs.limit(0), "held").collect() == []


class Blocks:
    """Stands in for a table of which only the number of rows matters."""

    def __init__(self, n):
        self.count = lambda: n


def test_totals_have_no_upper_limit(spark):
    """Made-up requests of two blocks whose counts add up to more than 32 bits hold."""
    rows = [(b, 0, (7).to_bytes(6, "little") + (9).to_bytes(6, "little"), packed(np.array([2 ** 32 - 1 - b, 1]))) for b in range(2)]
    answers = totalled(spark.createDataFrame(rows, REQUESTS), KeySpace(4, 6)).toArrow()
    assert answered(answers.slice(0, 1)).tolist() == [2 ** 33 - 3, 2] and sum(answers["mass"].to_pylist()) == 2 ** 33 - 1


def test_keys_and_buckets_fit_one_digest():
    assert [KeySpace.of(Blocks(n), 6) for n in (1, 160, 10 ** 6)] == [KeySpace(4, 6), KeySpace(7, 6), KeySpace(19, 5)]
