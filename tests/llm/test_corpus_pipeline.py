import random

import corpus_pipeline
from corpus_pipeline import STAGES


def test_stages_on_odd_rows(spark, tmp_path):
    """Made-up documents: clean ones, copies, junk, personal data, nulls, repeated rows and a clashing column."""
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    clean = [text(60) for _ in range(30)]
    rows = [(i, t, "en", f"s{i % 3}", len(t), 1) for i, t in enumerate(clean)]
    rows += [(100 + i, clean[i] + " tail", "en", "s0", 1, 1) for i in range(5)]
    rows += [(200, "junk " * 50, "en", "s1", 1, 1), (201, "short", None, None, None, None), (None,) * 6,
             (202, clean[3] + "\nx mail me@example.com", "en", None, 1, 1), rows[0], (None, text(40), "en", "s1", 3, 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row long"
    docs = spark.createDataFrame(rows, schema)
    seen = []
    for k, (name, stage) in enumerate(STAGES):
        out = stage(spark, docs, str(tmp_path))
        if k < len(STAGES) - 1:
            assert out.columns == docs.columns, name
        out.write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        seen.append(docs.collect())
        empty = stage(spark, spark.createDataFrame([], schema), str(tmp_path))
        assert empty.collect() == []
    quality, single, private, mix, pieces = seen
    assert {r.doc_id for r in quality} == {*range(30), *range(100, 105), 202, None} and len(quality) == 38
    assert sorted(str(r.doc_id) for r in single) == sorted(map(str, [*range(30), None]))
    assert all(r.text == clean[r.doc_id] for r in single if r.doc_id is not None)
    assert sorted(map(str, private)) == sorted(map(str, single))
    assert {r.doc_id for r in mix} <= {r.doc_id for r in single}
    assert sorted(str(r.text) for r in pieces) == sorted(str(r.text) for r in mix)


def test_run_reads_documents(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(40))
    spark.createDataFrame([(1, text, "en", "s", 9)], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= {text}
