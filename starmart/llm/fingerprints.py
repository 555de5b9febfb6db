"""Fingerprints of documents by consistent weighted sampling.

Each word of a text weighs as often as it occurs.  For every sample, each word
draws a value from gamma variates that depend on the word and the sample alone,
scaled by its weight; the word with the least value is the sample.  Two texts
agree on a sample with the probability of their generalised Jaccard similarity,
the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import sliced
from starmart.llm.hashing import mix, words_of
from starmart.session import table_path

#: Samples in a fingerprint, one byte each.
SAMPLES = 128
#: Text that is sorted together, about.
SLICE_BYTES = 32_000_000

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_NO_ID = -(1 << 63)


def _uniform(h: np.ndarray, shift: int) -> np.ndarray:
    """21 bits of a digest as a number between 0 and 1, both excluded."""
    return (((h >> _U(shift)) & _U(0x1FFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0 ** -21)


def sample_values(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each word and sample, a value to minimise; its last byte names the word and its weight class."""
    out = np.empty((len(words), SAMPLES), np.int64)
    samples = mix(np.arange(1, SAMPLES + 1, dtype=_U) * _STEP)
    for at in range(0, len(words), 1024):  # small enough to stay in the processor's cache
        h = mix(words[at:at + 1024, None] ^ samples)
        g = mix(h + _STEP)
        r = -np.log(_uniform(h, 0) * _uniform(h, 21))
        log_c = np.log(-np.log(_uniform(g, 0) * _uniform(g, 21)))
        beta = _uniform(h ^ g, 42)
        t = np.floor(np.log(weights[at:at + 1024, None].astype(np.float32)) / r + beta)
        value = log_c - r * (t - beta) - r
        name = (h ^ (t.astype(np.int64).view(_U) * _STEP)) * _STEP >> _U(56)
        out[at:at + 1024] = (value.astype(np.float64) * 2.0 ** 20).astype(np.int64) << 8 | name.astype(np.int64)
    return out


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """One row of SAMPLES bytes for each text; zeros for a text without words."""
    words, cuts = words_of([t.lower() for t in texts])
    counted, ends = [], [0]
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        found, often = np.unique(words[a:b], return_counts=True)
        counted.append(np.stack([found, often.astype(_U)]))
        ends.append(ends[-1] + len(found))
    found, often = np.concatenate(counted, axis=1) if counted else np.empty((2, 0), _U)
    # the values of a word with its weight are drawn once for all texts
    _, example, kind = np.unique(found + often * _STEP, return_index=True, return_inverse=True)
    values = sample_values(found[example], often[example])
    out = np.zeros((len(texts), SAMPLES), np.uint8)
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        if b > a:
            out[i] = values[kind[a:b]].min(axis=0) & 255
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity (0 to 1) of the texts behind two arrays of fingerprints.

    Samples of one byte agree by chance once in 256 times, which is taken off.
    Texts without words are alike, and unlike all others.
    """
    same = (a == b).mean(axis=1)
    empty = ~a.any(axis=1) | ~b.any(axis=1)
    return np.where(empty, same == 1, np.clip((same * 256 - 1) / 255, 0, 1)).astype(np.float64)


def with_next_text(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The rows (id, text) dealt into slices by descending id, each sorted and ended by the next slice's first row.

    Every text is shuffled once.  Only the slices' bounds and first ids reach the driver.
    """
    spark = docs.sparkSession
    total, high = docs.agg(F.sum(F.octet_length("text")), F.max("id")).first()
    count = max(1, int(total or 0) // slice_bytes, spark.sparkContext.defaultParallelism)
    if high is None:
        return docs.select(F.lit(0).alias("slice"), F.lit(False).alias("carried"), "id", "text")
    cuts = docs.agg(F.percentile_approx("id", [i / count for i in range(1, count)] or [0.5], 10_000)).first()[0]
    cuts = np.unique(np.array(cuts, np.int64))

    def place(ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(-cuts[::-1], -ids, "left") if len(cuts) else np.zeros(len(ids), np.int64)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(place(batch["id"].to_numpy()).astype(np.int32)), batch["id"]], ["slice", "id"])

    heads = sorted(map(tuple, docs.select("id").mapInArrow(dealt, "slice int, id bigint").groupBy("slice").agg(F.max("id")).collect()))
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}  # the first slice's head ends the last slice

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["slice", "carried", "id", "text"]
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(place(ids).astype(np.int32)), pa.array(np.zeros(len(ids), bool)),
                                              batch["id"], batch["text"]], names)
            heads = [i for i, x in enumerate(ids.tolist()) if x in before]
            if heads:
                part = batch.take(pa.array(heads))
                yield pa.RecordBatch.from_arrays([pa.array([before[x] for x in ids[heads].tolist()], pa.int32()),
                                                  pa.array([True] * len(heads)), part["id"], part["text"]], names)

    return docs.mapInArrow(route, "slice int, carried boolean, id bigint, text string") \
        .repartitionById(len(cuts) + 1, "slice").sortWithinPartitions("slice", "carried", F.desc("id"), "text")


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint of every text, of an edited version of it, and their likeness.

    The edited text has its second half replaced by the start of the next
    document's text, in descending order of keys; the last document is followed
    by the first.  A null text is empty.  Rows without a key come last, rows
    with equal keys in the order of their texts.  Other columns are ignored,
    whatever their names.
    """
    rows = with_next_text(docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(_NO_ID)).alias("id"),
                                      F.coalesce(text, F.lit("")).alias("text")))
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in sliced(batches):
            held += zip(batch["id"].to_pylist(), batch["text"].to_pylist(), batch["carried"].to_pylist())
            own = [i for i in range(len(held) - 1) if not held[i][2]]
            texts = [t for _, t, _ in held]
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in own]
            edited = [e.encode() for e in edited]
            prints = fingerprints([t.encode() for t in texts] + edited)
            mine, after, changed = prints[own], prints[[i + 1 for i in own]], prints[len(texts):]
            yield pa.RecordBatch.from_pydict(dict(zip(names, [
                pa.array([held[i][0] for i in own], pa.int64()), pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(e).hexdigest() for e in edited], pa.string()),
                pa.array([p.tobytes().hex() for p in mine], pa.string()),
                pa.array([p.tobytes().hex() for p in changed], pa.string()),
                pa.array(likeness(mine, changed)), pa.array(likeness(mine, after))])))
            held = held[-1:]

    return rows.mapInArrow(compare, "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                    "edited_fingerprint string, near_edited double, near_next double") \
        .withColumn("id", F.when(F.col("id") != _NO_ID, F.col("id"))).withColumnRenamed("id", key)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(spark.read.parquet(table_path(source_dir, "documents")))
