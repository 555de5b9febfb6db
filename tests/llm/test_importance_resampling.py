import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from starmart.llm.importance_resampling import importance_resampled, summed_gains, _planes


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def brute_force(rows, target, share=5, seed=42):
    found = {i: features(t) for i, t in rows}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in target for b in features(x)[1])
    top, bottom = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * top / ((s[b] + 1) * bottom))) for b in range(10_000)}
    out = {}
    for i, (n, f) in found.items():
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, (n, _) in found.items() if n >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[:share * len(able) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


def made_up_rows():
    rng = random.Random(8)
    words = ["Été", "ĀB", "x1", "don't", "a", "the", "THE", "q" * 3000, "日本", "w-x"] + [f"w{i}" for i in range(300)]
    texts = [None, "", " ,;\n", "one", "one two", "é" * 70_000, "the " * 30_000, "\x00a\x7fb\x1f"]
    texts += [rng.choice([" ", "\n", ", "]).join(rng.choices(words, k=rng.randrange(120))) for _ in range(400)]
    return list(zip(rng.sample(range(10_000), len(texts)), texts)), \
        [None, "", *(" ".join(rng.choices(words[:40], k=30)) for _ in range(20))]


def test_equals_plain_sums_over_features(spark):
    rows, target = made_up_rows()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int").repartition(5)
    target_rows = spark.createDataFrame([(t,) for t in target], "text string")
    for share in (5, 40, 100):
        got = {r.doc_id: (r.n_features, r.weight, r.score, r.rank)
               for r in importance_resampled(docs, target_rows, share=share).collect()}
        assert got == brute_force(rows, target, share)


def test_equal_scores_missing_keys_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, None)], "doc_id long, text string")
    rows = importance_resampled(docs, docs.limit(0), share=100).collect()
    assert sorted(r["rank"] for r in rows if r.n_words) == [1, 2, 3]
    assert [(r.n_features, r.weight, r["rank"]) for r in rows if not r.n_words] == [(0, 0, None)]
    assert importance_resampled(docs.limit(0), docs).collect() == []


def test_shared_bits_give_exact_sums():
    rng = np.random.default_rng(1)
    counts, gains = rng.integers(0, 700, (9, 130)), rng.integers(-9000, 9000, 130)
    parts = [_planes(np.maximum(sign * gains, 0)[None])[:, 0] for sign in (1, -1)]
    assert summed_gains(counts, *parts).tolist() == (counts @ gains).tolist()
