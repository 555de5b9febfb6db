import hashlib
import random
import re

from starmart.llm.personal_data import KINDS, masked, personal_data, personal_data_spans, plain_spans

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return (kind == 0 or kind == 1 and all(int(p) <= 255 for p in value.split("."))
            or kind == 2 and 16 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 8 <= len(digits) <= 15)


def plain(text):
    return [(k, m.start(), m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m[0])]


def test_plain_spans_equal_the_patterns_as_written():
    """Random strings of the characters that matter, and made-up values."""
    rng = random.Random(1)
    values = ["a@b.c", "x_@d.e.f", "1.2.3.4", "255.0.0.1", "4111 1111 1111 1111", "4111-1111-1111-1111",
              "+1 (212) 555-0100", "+49.30.1234567", "@", ".", " ", "é", "4", "00", "+", "-", "(", "1.2.3.4.5", "256"]
    for _ in range(20_000):
        text = "".join(rng.choices(values, k=rng.randrange(9)))
        assert plain_spans(text) == plain(text), text
    for text in ["1" * 100_000, "@" * 50_000, "a" * 100_000 + "@", "+1" + "." * 100_000, "1." * 50_000]:
        plain_spans(text)


def rows():
    """Made-up people: known forms teach the context that then finds other forms."""
    rng = random.Random(2)
    number = lambda: f"{rng.randrange(200, 999)}-555-{rng.randrange(1000, 9999)}"
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    out = [f"{word()} please call +1 {number()} {word()}" for _ in range(40)]
    out += [f"{word()} {word()} write to {word()}@example.com {word()}" for _ in range(40)]
    out += [f"{word()} order {word()} {number()} {word()}" for _ in range(10)]
    return out + ["é please call 212-555-0199 now", "so write to jo at example dot com today", None, "", "x" * 200_000]


def test_contexts_find_other_forms(spark):
    texts = rows()
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    got = {r.doc_id: r for r in personal_data(docs).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(texts):
        base = plain(text or "") if len(text or "") < 1000 else []
        assert [tuple(s) for s in got[i].base] == base
        assert got[i].base_sha256 == hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in base).encode()).hexdigest()
        assert set(got[i].base) <= set(got[i].spans)
    assert [tuple(s) for s in got[90].spans] == [(3, 14, 26)]
    assert [tuple(s) for s in got[91].spans] == [(0, 12, 33)]
    assert all(got[i].spans == [] for i in range(80, 90))

    clean = {r.doc_id: r for r in masked(docs).collect()}
    assert clean[90].text == "é please call <phone> now" and clean[91].text == "so write to <email> today"
    assert clean[92].text is None and clean[93].text == "" and clean[94].text == texts[94]
    assert all(clean[i].text == texts[i] and clean[i].base == "other" for i in range(80, 90))


def test_values_in_many_good_contexts_stay(spark):
    """Made-up numbers: a hotline without country code stands in twenty contexts that are full of phone numbers."""
    texts = [f"office{c} call +1 {200 + c}-555-{1000 + i} now" for c in range(20) for i in range(10)]
    texts += [f"office{c} call 212-555-0199 now" for c in range(20)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data(docs).collect()}
    assert all(spans[i] == [(3, texts[i].index("212"), texts[i].index(" now"))] for i in range(200, 220))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a@b.c"), (1, "a@b.c"), (None, "a@b.c")], "doc_id long, text string")
    assert [len(r.spans) for r in personal_data(docs).collect()] == [1, 1, 1]
    assert [r.text for r in masked(docs).collect()] == ["<email>"] * 3
    assert personal_data(docs.limit(0)).collect() == [] == masked(docs.limit(0)).collect()


def test_counts_are_by_kind_wherever_a_span_stands(spark, tmp_path):
    """Made-up values."""
    texts = ["", "to a@b.c and d@e.f", "from 1.2.3.4", "4111 1111 1111 1111, x@y.z, 4111-1111-1111-1111", "+1 (212) 555-0100, 8.8.8.8"]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    counts = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data_spans(spark, str(tmp_path)).collect()}
    assert counts == {0: (0, 0, 0, 0), 1: (2, 0, 0, 0), 2: (0, 1, 0, 0), 3: (1, 0, 2, 0), 4: (0, 1, 0, 1)}
