"""Find and remove passages of a benchmark in training documents.

Any ten words in a row of a benchmark item are a phrase; a shorter item is one
phrase.  Training documents are indexed in shards of about a million words,
each by the task that reads them.  All phrases are searched in each shard's
index, their places are located and merged to spans of the documents.  So the
documents are read once and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import raw_texts, sliced
from starmart.llm.hashing import NOT_ALPHANUMERIC, gram_digests, mix, words_of
from starmart.llm.phrase_index import PhraseIndex
from starmart.session import table_path

WINDOW = 10
SHARD_WORDS = 1_000_000
#: Benchmark text that is sent to all tasks at a time.
PART_BYTES = 32_000_000
_SEPARATOR = re.compile(b"[" + re.escape(NOT_ALPHANUMERIC) + b"]")
_STATE = "spans array<struct<first: int, last: int>>, items array<string>"


class Phrases:
    """The distinct phrases of some benchmark items, and which items have each."""

    def __init__(self, items: pa.Table, window: int):
        self.window, self.ids = window, items["item"].to_pylist()
        self.words, cuts = words_of([t.lower() for t in raw_texts(items["text"])], NOT_ALPHANUMERIC)
        size = np.diff(cuts)
        length, runs = np.minimum(size, window), np.where(size > 0, np.maximum(size - window, 0) + 1, 0)
        owner = np.repeat(np.arange(len(runs)), runs)
        starts = np.arange(len(owner)) + np.repeat(cuts[:-1] - np.cumsum(runs) + runs, runs)
        digest = np.empty(len(owner), np.uint64)
        for n in np.unique(length[owner]).tolist():
            own = length[owner] == n
            digest[own] = mix(gram_digests(self.words, n)[starts[own]] + np.uint64(n))
        order = np.argsort(digest, kind="stable")
        new = np.flatnonzero(np.diff(digest[order], prepend=digest[order][:1] + np.uint64(1)))
        #: phrase p stands in the items owners[bounds[p]:bounds[p + 1]]
        self.owners, self.bounds = owner[order], np.append(new, len(order))
        self.starts, self.lengths = starts[order[new]], length[owner[order[new]]]


def _found(words: np.ndarray, cuts: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the words a phrase covers, and the distinct pairs (text, item) with a phrase in common."""
    edges, pairs = np.zeros(len(words) + 1, np.int64), [np.empty(0, np.int64)]
    for start in range(0, len(words), SHARD_WORDS):
        shard = words[start:start + SHARD_WORDS + phrases.window - 1]
        for phrase, place in PhraseIndex(shard).places(phrases.words, phrases.starts, phrases.lengths):
            place, length = place + start, phrases.lengths[phrase]
            text = np.searchsorted(cuts, place, "right") - 1
            inside = place + length <= cuts[text + 1]  # not from one text into the next
            phrase, place, length, text = phrase[inside], place[inside], length[inside], text[inside]
            np.add.at(edges, place, 1)
            np.add.at(edges, place + length, -1)
            once = np.unique(text * len(phrases.starts) + phrase)
            text, phrase = np.divmod(once, max(1, len(phrases.starts)))
            held = phrases.bounds[phrase + 1] - phrases.bounds[phrase]
            item = phrases.owners[np.arange(int(held.sum())) + np.repeat(phrases.bounds[phrase] - np.cumsum(held) + held, held)]
            pairs.append(np.unique(np.repeat(text, held) * len(phrases.ids) + item))
    text, item = np.divmod(np.unique(np.concatenate(pairs)), max(1, len(phrases.ids)))
    return np.cumsum(edges)[:-1] > 0, text, item


def _spans(hit: np.ndarray) -> list[dict]:
    edge = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
    return [{"first": a, "last": b - 1} for a, b in zip(edge[::2], edge[1::2])]


def _scanned(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """``docs`` (text, spans, items and any others) with what these phrases add to spans and items."""
    sent = docs.sparkSession.sparkContext.broadcast(phrases)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words, cuts = words_of([t.lower() for t in raw_texts(batch["__text"])], NOT_ALPHANUMERIC)
            hit, text, item = _found(words, cuts, sent.value)
            spans, items = batch["spans"].to_pylist(), batch["items"].to_pylist()
            bounds = np.searchsorted(text, np.arange(len(spans) + 1)).tolist()
            for i in np.unique(text).tolist():
                own = hit[cuts[i]:cuts[i + 1]]
                for known in spans[i]:
                    own[known["first"]:known["last"] + 1] = True
                spans[i] = _spans(own)
                names = (sent.value.ids[k] for k in item[bounds[i]:bounds[i + 1]].tolist())
                items[i] = sorted({*items[i], *(n for n in names if n is not None)})
            out = {"n_words": pa.array(np.diff(cuts)), "spans": pa.array(spans, batch.schema.field("spans").type),
                   "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([out.get(n, batch[n]) for n in batch.schema.names], batch.schema.names)

    return docs.mapInArrow(scan, docs.schema)


def _marked(docs: DataFrame, items: DataFrame, text: str, item: str, item_text: str, window: int) -> DataFrame:
    """``docs`` with __text, n_words, spans and items."""
    items = items.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    out = docs.select("*", F.col(text).alias("__text"), F.lit(0).cast("bigint").alias("n_words"),
                      F.from_json(F.lit("[]"), "array<struct<first: int, last: int>>").alias("spans"),
                      F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        out = _scanned(out, Phrases(own.toArrow(), window))
    return out


def benchmark_spans(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                    item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """(key, n_words, spans, items) for every row of ``docs``.

    ``spans`` are the runs of words (numbers of the first and last, from 0) that
    a phrase of ``items`` covers, merged where they touch; ``items`` names the
    items that have one of these phrases, in order.  Words are runs of letters,
    digits and all characters beyond ASCII, with A-Z in lower case.  Null and
    empty texts have no words, on either side.  An item without a name hits
    words but is not named, and items with equal names are named once.
    Repeated rows get a row each; other columns are ignored, whatever their
    names.  A benchmark larger than some tens of megabytes is searched in
    several parts, each against all documents.
    """
    own = docs.select(F.col(key).alias("__key"), F.col(text).alias("__source"))
    return _marked(own, items, "__source", item, item_text, window) \
        .select(F.col("__key").alias(key), "n_words", "spans", "items")


def without_benchmark(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id",
                      item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with the spans cut out of their texts; all rows and columns stay.

    A span ends with its last word, so punctuation and blanks around it stay.
    Null stays null.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row")
    marked = _marked(docs.select(row, F.col(text).alias("__source")), items, "__source", item, item_text, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = batch["__source"].to_pylist()
            for i, spans in enumerate(batch["spans"].to_pylist()):
                if spans:
                    raw, left, done = texts[i].encode(), [], 0
                    offsets = [m.start() for m in re.finditer(b"[^" + re.escape(NOT_ALPHANUMERIC) + b"]+", raw)]
                    for span in spans:
                        left.append(raw[done:offsets[span["first"]]])
                        end = _SEPARATOR.search(raw, offsets[span["last"]])
                        done = end.start() if end else len(raw)
                    texts[i] = b"".join([*left, raw[done:]]).decode()
            yield pa.RecordBatch.from_arrays([batch["__row"], pa.array(texts, pa.string())], ["__row", "__kept"])

    kept = marked.select("__row", "__source", "spans")
    kept = kept.mapInArrow(cut, kept.select("__row", F.col("__source").alias("__kept")).schema)
    return kept.select(*[F.col("__kept").alias(c) if c == text else F.col("__row")[c].alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document stand in the benchmark, and in which items."""
    docs, items = (spark.read.parquet(table_path(source_dir, t)) for t in ("documents", "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return benchmark_spans(docs, items).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
