"""Draw the documents that look most like a target set of texts.

A text's features are its runs of one to three words, hashed into buckets.  A
bucket's gain tells how much more frequent it is in the target than in the
corpus, and a document's weight is the sum of the gains of its features.

The sums are taken bit by bit.  A document's bucket counts become planes of one
bit per bucket, one plane for each power of two, and so do the gains, positive
and negative ones apart.  The set bits that two planes share, times both powers
of two, add up to the exact weight without a product per feature.

Documents are drawn without replacement in proportion to their weights'
exponentials: a random number that depends on the key alone is added to each
weight, and the highest sums win.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import raw_texts, sliced, stored
from starmart.llm.hashing import NOT_ALPHANUMERIC, word_digests
from starmart.operators.keys import assign_ids
from starmart.session import table_path

BUCKETS = 10_000
#: Documents with fewer words are not drawn.
MIN_WORDS = 20
#: Hundredths of the eligible documents that are drawn.
SHARE = 5
SEED = 42
#: Documents whose planes are held at a time.
_TOGETHER = 64
_WORD = re.compile(b"[^" + re.escape(NOT_ALPHANUMERIC) + b"]+")


@lru_cache(maxsize=4096)
def _appended(length: int) -> np.ndarray:
    """What ``length`` more bytes do to a checksum, as tables for each of its four bytes."""
    more = bytes(length)
    start = zlib.crc32(more)
    table = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        own, at = table[bit // 8], 1 << bit % 8
        own[at:2 * at] = own[:at] ^ np.uint32(zlib.crc32(more, 1 << bit) ^ start)
    return table


def feature_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of one to three words, its text's number, and the words of each text.

    A run's bucket is the CRC-32 of its words, joined by a blank, modulo the
    number of buckets.  Checksums are computed for distinct words only; those
    of longer runs follow from them.
    """
    data = b"\n".join(texts).lower()
    digests, offsets = word_digests(data, NOT_ALPHANUMERIC)
    ends = np.cumsum([len(t) + 1 for t in texts]) if texts else np.empty(0, np.int64)
    owner = np.searchsorted(ends, offsets, "right")
    n_words = np.bincount(owner, minlength=len(texts))
    if not len(digests):
        return np.empty(0, np.int64), owner, n_words
    _, example, kind = np.unique(digests, return_index=True, return_inverse=True)
    words = [_WORD.match(data, at).group() for at in offsets[example].tolist()]
    lengths, step = np.unique([len(w) + 1 for w in words], return_inverse=True)
    tables, step = np.stack([_appended(n) for n in lengths.tolist()]), step[kind]
    run = np.array([zlib.crc32(w) for w in words], np.uint32)[kind]
    last = np.array([zlib.crc32(b" " + w) for w in words], np.uint32)[kind]
    buckets, owners = [run % BUCKETS], [owner]
    for n in (1, 2):
        before, at = run[:-1], step[n:]
        run = last[n:] ^ tables[at, 0, before & 255] ^ tables[at, 1, before >> 8 & 255] \
            ^ tables[at, 2, before >> 16 & 255] ^ tables[at, 3, before >> 24]
        inside = owner[n:] == owner[:-n]
        buckets.append(run[inside] % BUCKETS)
        owners.append(owner[n:][inside])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners), n_words


def _planes(numbers: np.ndarray) -> np.ndarray:
    """Rows of whole numbers from 0 as bit planes: (power of two, row, buckets in words of 64)."""
    planes = []
    for power in range(max(1, int(numbers.max(initial=0)).bit_length())):
        bits = np.packbits(numbers >> power & 1, axis=1, bitorder="little")
        planes.append(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(np.uint64))
    return np.stack(planes)


def summed_gains(counts: np.ndarray, rises: np.ndarray, falls: np.ndarray) -> np.ndarray:
    """The sum of count times gain for every row of bucket counts.

    ``rises`` and ``falls`` are the planes of the positive gains and of the
    negative ones without their sign.
    """
    total = np.zeros(len(counts), np.int64)
    for power, held in enumerate(_planes(counts)):
        for sign, gains in ((1, rises), (-1, falls)):
            for other, gain in enumerate(gains):
                total += sign * (np.bitwise_count(held & gain).sum(axis=1, dtype=np.int64) << (power + other))
    return total


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; the only thing the driver receives."""
    schema = pa.schema([("bucket", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in sliced(batches):
            total += np.bincount(feature_buckets(raw_texts(batch[text]))[0], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], schema=schema)

    out = np.zeros(BUCKETS, np.int64)
    for row in docs.select(text).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def _luck(key: int | None, seed: int) -> int:
    """A thousand times a random number of the Gumbel distribution, from the key alone."""
    draw = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2 ** 32)))


def weighed_documents(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text",
                      seed: int = SEED) -> DataFrame:
    """(key, n_words, n_features, weight, score) of every row of ``docs``."""
    rises, falls = _planes(np.maximum(gains, 0)[None])[:, 0], _planes(np.maximum(-gains, 0)[None])[:, 0]
    names = [key, "n_words", "n_features", "weight", "score"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            keys = batch["__key"].to_pylist()
            buckets, owner, n_words = feature_buckets(raw_texts(batch["__text"]))
            order = np.argsort(owner, kind="stable")
            buckets, owner = buckets[order], owner[order]
            weight = np.zeros(len(keys), np.int64)
            for start in range(0, len(keys), _TOGETHER):
                stop = min(start + _TOGETHER, len(keys))
                a, b = np.searchsorted(owner, [start, stop])
                counts = np.bincount((owner[a:b] - start) * BUCKETS + buckets[a:b], minlength=(stop - start) * BUCKETS)
                weight[start:stop] = summed_gains(counts.reshape(-1, BUCKETS), rises, falls)
            score = weight + np.array([_luck(k, seed) for k in keys], np.int64)
            yield pa.RecordBatch.from_arrays([batch["__key"], pa.array(n_words.astype(np.int64)),
                                              pa.array(np.bincount(owner, minlength=len(keys)).astype(np.int64)),
                                              pa.array(weight), pa.array(score)], names)

    return docs.select(F.col(key).cast("bigint").alias("__key"), F.col(text).alias("__text")) \
        .mapInArrow(weigh, ", ".join(f"`{n}` bigint" for n in names))


def drawn_by_score(rows: DataFrame, key: str, min_words: int = MIN_WORDS, share: int = SHARE) -> DataFrame:
    """Add ``rank``: 1, 2, 3 ... for the rows drawn by the highest score, null for all others.

    Only rows that may be drawn are sorted: an approximate quantile, taken a
    little low, cuts off most of the others, and the count behind it shows that
    it left enough.
    """
    eligible = rows.where(F.col("n_words") >= min_words)
    n = eligible.count()
    drawn = share * n // 100
    low = eligible.agg(F.percentile_approx("score", max(0.0, 1 - share / 100 - 0.002), 2000)).first()[0]
    if low is None or eligible.where(F.col("score") >= low).count() < drawn:
        low = -(1 << 63)
    in_reach = (F.col("n_words") >= min_words) & (F.col("score") >= low)
    ranked = assign_ids(rows.where(in_reach), [F.desc("score"), F.asc_nulls_last(key)], id_col="rank")
    return rows.where(~in_reach).withColumn("rank", F.lit(None).cast("bigint")) \
        .unionByName(ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))))


def importance_resampled(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
                         min_words: int = MIN_WORDS, share: int = SHARE, seed: int = SEED) -> DataFrame:
    """(key, n_words, n_features, weight, score, rank) for every row of ``docs``; ``rank`` is null unless drawn.

    Both tables have their texts in the column ``text``.  Words are runs of
    letters, digits and all characters beyond ASCII, with A-Z in lower case.  A
    null or empty text has no features and weight 0.  Ties go to the smaller
    key, and rows without a key come last among them and share one random
    number.  Repeated rows are drawn like others, side by side.  An empty
    target makes rare buckets gain; other columns are ignored, whatever their
    names.  The same rows and seed always give the same draw.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    return drawn_by_score(stored(weighed_documents(docs, gains, key, text, seed), "weights"), key, min_words, share)


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight and draw of every document, with the benchmark's texts as the target."""
    docs, target = (spark.read.parquet(table_path(source_dir, t)) for t in ("documents", "benchmark"))
    return importance_resampled(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
