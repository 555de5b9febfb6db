import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm.sampled_pieces import Vocabulary, decoded, encoded, segmented, tokenizer_path

TEXTS = [None, "", " ", "a", "  two  blanks ", "line\n\nend\n", "\r\n\ttab;\r", "▁ sign ▁▁", "né 梦 😀 \x00\x1c", "x" * 3000,
         "the cat sat on the mat", "<0x0A> <unk> </s>", " ".join(["word"] * 20_000)]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_path())


def test_decoding_restores_every_text(spark, vocabulary):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices("ab e\n▁ th梦é\r;", k=60)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    rows = encoded(docs.repartition(3), vocabulary)
    got = {r.doc_id: r for r in decoded(rows, vocabulary).collect()}
    assert [got[i].text for i in range(len(texts))] == texts
    again = {r.doc_id: r.pieces for r in encoded(docs.repartition(1), vocabulary).collect()}
    assert again == {i: r.pieces for i, r in got.items()}
    assert {r.doc_id: r for r in segmented(docs, vocabulary).collect()} == got
    other = {r.doc_id: r.pieces for r in encoded(docs, vocabulary, seed=1).collect()}
    assert other[12] != again[12] and other[0] is None and other[1] == []
    assert encoded(docs.limit(0), vocabulary).collect() == []


def test_long_texts_without_blanks(vocabulary):
    """Texts longer than what is worked on together, between short ones; the time would be minutes with a step for each character."""
    rng = random.Random(2)
    texts = ["", "before", "".join(rng.choices("abcdeé梦/=", k=2_000_000)), "", "x" * 513, "after"]
    ids, bounds = vocabulary.encode(texts, np.arange(6).astype(np.uint64))
    assert vocabulary.decode(ids, bounds) == texts
    alone, _ = vocabulary.encode(texts[2:3], np.array([2], np.uint64))
    assert np.array_equal(alone, ids[bounds[2]:bounds[3]])


def test_segmentations_are_drawn_by_weight():
    """All ways to cut a short text, with their chances, against the drawn ones."""
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "aba", *(f"<0x{i:02X}>" for i in range(256))]
    scores = [-9.0, -8.0, -7.0, -2.0, -3.0, -1.0, -5.0] + [0.0] * 256
    vocabulary = Vocabulary(pieces, scores, [True] * 7 + [False] * 256)
    text, weight = "▁abab", {p: 1 / (2 - s) for p, s in zip(pieces[:7], scores)}
    chances = {}
    for cuts in itertools.product([0, 1], repeat=4):
        parts, last = [], 0
        for i, c in enumerate([*cuts, 1], 1):
            if c:
                parts.append(text[last:i])
                last = i
        if all(p in weight for p in parts):
            chances[tuple(map(pieces.index, parts))] = math.prod(weight[p] for p in parts)
    n = 40_000
    ids, bounds = vocabulary.encode(["abab"] * n, np.arange(n).astype(np.uint64))
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in zip(bounds, bounds[1:]))
    for way, chance in chances.items():
        assert drawn[way] / n == pytest.approx(chance / sum(chances.values()), abs=0.01)
    assert sum(drawn[w] for w in chances) >= 0.99 * n
