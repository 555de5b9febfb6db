import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm.fingerprints import edited_fingerprints, fingerprints, likeness


def test_agreement_is_the_weighted_similarity():
    """Mean over many random pairs of texts against the exact similarity."""
    rng = random.Random(1)
    errors = []
    for _ in range(150):
        a = Counter({f"w{i}": rng.randrange(1, 9) for i in range(60)})
        b = Counter({w: rng.choice([n, n, rng.randrange(1, 20)]) for w, n in a.items() if rng.random() < 0.8})
        b.update({f"v{i}": 3 for i in range(rng.randrange(30))})
        exact = sum((a & b).values()) / sum((a | b).values())
        x, y = fingerprints([" ".join(c.elements()).encode() for c in (a, b)])
        errors.append(likeness(x[None], y[None])[0] - exact)
    assert abs(np.mean(errors)) < 0.012 and np.std(errors) < 0.06


def test_edited_texts_and_neighbours(spark):
    """Made-up texts, among them null, empty, accented and very long ones."""
    rng = random.Random(2)
    texts = [None, "", "é", "ab", "x" * 70_000, *(" ".join(rng.choices(["é", "b", "cc", "dd\n"], k=rng.randrange(400))) for _ in range(95))]
    ids = rng.sample(range(1000), 100)
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)], "doc_id long, text string, id long").repartition(7)
    got = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    by = {i: t or "" for i, t in zip(ids, texts)}
    order = sorted(by, reverse=True)
    assert sorted(got) == sorted(by)
    for i, after in zip(order, order[1:] + order[:1]):
        text, half = by[i], len(by[i]) // 2
        edited = text[:len(text) - half] + by[after][:half]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, changed, following = fingerprints([text.encode(), edited.encode(), by[after].encode()])
        assert (r.fingerprint, r.edited_fingerprint) == (own.tobytes().hex(), changed.tobytes().hex())
        assert r.near_edited == pytest.approx(likeness(own[None], changed[None])[0])
        assert r.near_next == pytest.approx(likeness(own[None], following[None])[0])


def test_few_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c d")], "doc_id long, text string")
    got = edited_fingerprints(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "1", "None"]
    one = edited_fingerprints(docs.where("doc_id is null")).collect()
    assert one[0].near_next == 1 and one[0].n_chars == 3
    assert edited_fingerprints(docs.limit(0)).collect() == []
