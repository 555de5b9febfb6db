import random
import re

import numpy as np

from starmart.llm.fm_index import PassageIndex
from starmart.llm.substring_dedup import without_repeated_passages


def brute_force(rows, window=50):
    """What is left of each text, by a table of all windows and their smallest document."""
    split = {i: re.findall("[^ \t-\r]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(split):
        for k in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][k:k + window]), i)
    out = {}
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - window + 1) if first[tuple(words[k:k + window])] < i for j in range(window)}
        out[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    return out


def made_up_rows():
    rng = random.Random(6)
    some = lambda n: rng.choices([f"é{i}" for i in range(400)], k=n)
    shared = [some(n) for n in (49, 50, 51, 90, 300)]
    texts = [None, "", "a b", " ".join(["w"] * 3000), " ".join(["w"] * 200), " ".join(["a", "b"] * 100), " ".join(["b", "a"] * 60)]
    for _ in range(70):
        words = some(rng.choice([0, 10, 100]))
        for _ in range(rng.randrange(4)):
            words += rng.choice(shared) + some(rng.choice([0, 1, 30]))
        texts.append(rng.choice([" ", "\n", "  \t"]).join(words))
    texts += [texts[-1]] * 6 + [" ".join(some(20_000) + shared[4])]
    ids = rng.sample(range(500), len(texts))
    return list(zip(ids, texts))


def test_equals_table_of_all_windows(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, `key` int").repartition(4)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_passages(docs).collect()}
    assert got == brute_force(rows)


def test_order_counts_and_a_passage_of_most_documents_is_found_at_any_edge(spark):
    """Made-up lists with two items swapped between equal separators, and one passage in most documents."""
    rng = random.Random(9)
    rows = []
    for i in range(40):
        items = [f"i{i}x{k}" for k in range(26)]
        rows.append((2 * i, " | ".join(items)))
        a, b = rng.sample(range(26), 2)
        items[a], items[b] = items[b], items[a]
        rows.append((2 * i + 1, " | ".join(items)))
    hot = [f"h{k}" for k in range(60)]
    for i in range(300):
        edges = [[f"w{rng.randrange(50)}" for _ in range(rng.randrange(40))] for _ in range(2)]
        rows.append((100 + i, " ".join(edges[0] + hot + edges[1])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_passages(docs).collect()}
    assert got == brute_force(rows)


def test_equal_missing_keys_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, None)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in without_repeated_passages(docs).collect())
    assert got == [("3", 0), ("3", 0), ("None", 0), ("None", 60)]
    assert without_repeated_passages(docs.limit(0)).collect() == []


def test_index_finds_least_owner_of_each_window():
    rng = np.random.default_rng(2)
    for window in (1, 2, 3, 4, 7):
        passages = [rng.integers(0, 3, rng.integers(window, 30)).astype(np.uint64) for _ in range(40)]
        owners = rng.permutation(40)
        lengths = np.array([len(p) for p in passages])
        got = PassageIndex(np.concatenate(passages), lengths, owners, window).least_owners().tolist()
        first = {}
        for owner, p in sorted(zip(owners.tolist(), passages), key=lambda x: x[0]):
            for k in range(len(p) - window + 1):
                first.setdefault(tuple(p[k:k + window]), owner)
        assert got == [first[tuple(p[k:k + window])] for p in passages for k in range(len(p) - window + 1)]
