"""Quality rules: counts within each document, and lines that a host repeats across documents.

A host's menus, notices and footers are lines that stand in many of its
documents.  Every normalised line is counted by the distinct documents of its
host, exact copies of a text as one.  Lines above the limit are removed from all
documents but the first that has them, and a document that loses most of its
words is rejected.  So a page that a host repeats with small changes is still
kept once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import sliced, stored
from starmart.llm.hashing import gram_digests, words_of
from starmart.session import table_path

MIN_WORDS = 20
#: Highest percentage of words that may lie in repeated windows of eight words.
MAX_REPEATED = 30
WINDOW = 8
#: A line may stand in this many distinct documents of a host.
MAX_DOCUMENTS = 20
#: A document is rejected when it loses at least this percentage of its words.
MAX_REMOVED = 67

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
#: Normalised lines: A-Z as a-z, every digit as 0.
_NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"abcdefghijklmnopqrstuvwxyz000000000")
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in windows found at least twice in the text."""
    grams = gram_digests(words, window)
    order = np.sort(grams)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(grams, again))
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edge)))


def _lines(raw: bytes) -> tuple[int, list[dict]]:
    """Number of lines equal to an earlier one, and every normalised line."""
    seen, known, repeats, lines = set(), set(), 0, []
    for place, line in enumerate(raw.split(b"\n")):
        own = line.translate(_NORMAL).split()
        if own:
            repeats += line in seen
            seen.add(line)
            digest = xxhash.xxh3_64_intdigest(b" ".join(own)) >> 1
            lines.append({"line": digest, "place": place, "words": len(own), "first": digest not in known})
            known.add(digest)
    return repeats, lines


def line_statistics(docs: DataFrame) -> DataFrame:
    """Counts and lines of every row of ``docs`` (digest, doc_id, text, host), stored with a row number."""
    schema = pa.schema([("row", pa.int64()), ("digest", pa.int64()), ("doc_id", pa.int64()), ("host", pa.string()),
                        *((c, pa.int64()) for c in _COUNTS),
                        ("lines", pa.list_(pa.struct([("line", pa.int64()), ("place", pa.int32()),
                                                      ("words", pa.int32()), ("first", pa.bool_())])))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for batch in sliced(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            raw = [t.encode() for t in texts]
            words, cuts = words_of(raw)
            rows = []
            for i, (text, *known) in enumerate(zip(texts, *(batch[c].to_pylist() for c in ("digest", "doc_id", "host")))):
                own = words[cuts[i]:cuts[i + 1]]
                repeats, lines = _lines(raw[i])
                rows.append(dict(zip(("digest", "doc_id", "host"), known)) | {
                             "row": number, "n_words": len(own),
                             "word_chars": len(text) - sum(map(text.count, _SPACES)),
                             "n_symbols": sum(map(text.count, _SYMBOLS)), "n_dup_lines": repeats,
                             "n_repeat_words": repeated_words(own), "lines": lines})
                number += 1
            yield pa.RecordBatch.from_pylist(rows, schema)

    return stored(docs.mapInArrow(count, "row bigint, digest bigint, doc_id bigint, host string, " + ", ".join(f"{c} bigint" for c in _COUNTS)
                  + ", lines array<struct<line: bigint, place: int, words: int, first: boolean>>"), "lines")


def quality_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                     max_documents: int = MAX_DOCUMENTS, max_removed: int = MAX_REMOVED) -> DataFrame:
    """One row per row of ``docs``: key, counts, removed lines and whether the document is kept.

    ``removed_lines`` holds the places (from 0, split at \\n) of lines that more
    than ``max_documents`` distinct texts of the host have; ``removed_words`` are
    the words in them.  The document with the smallest key keeps such a line,
    and so do its exact copies.  A document is kept if it has at least 20 words, at most 30 % of them in repeated windows of eight
    words, and loses less than ``max_removed`` % of them.  A null text is empty
    and fails; rows without a host are one host of their own.  Repeated rows
    get a row each; other columns are ignored, whatever their names.
    """
    return _verdicts(_keyed(docs, key, text, host), max_documents, max_removed).select(
        F.col("doc_id").alias(key), F.col("host").alias(host), *_COUNTS, "base_failed", "kept",
        "removed_words", "removed_lines")


def _keyed(docs: DataFrame, key: str, text: str, host: str) -> DataFrame:
    return docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"),
                       F.col(host).cast("string").alias("host"), F.xxhash64(F.col(text)).alias("digest"))


def _repeated_lines(lines: DataFrame, max_documents: int) -> DataFrame:
    """(line, keeper): lines in more than ``max_documents`` distinct texts, and the text that keeps each."""
    texts = lines.where("first").groupBy("line", "digest").agg(F.min("doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("digest"))
    return texts.groupBy("line").agg(F.count("*").alias("n"), F.min_by("digest", order).alias("keeper")) \
        .where(F.col("n") > max_documents).select("line", "keeper")


def _verdicts(docs: DataFrame, max_documents: int, max_removed: int) -> DataFrame:
    rows = line_statistics(docs)
    lines = rows.select("row", "digest", "doc_id", "host", F.explode("lines").alias("l")) \
        .select("row", "digest", "doc_id", "l.place", "l.words", "l.first",
                F.xxhash64(F.coalesce("host", F.lit("")), F.col("host").isNull(), "l.line").alias("line"))
    removed = lines.join(_repeated_lines(lines, max_documents), "line").where("digest <> keeper").groupBy("row") \
        .agg(F.sort_array(F.collect_list("place")).alias("removed_lines"), F.sum("words").alias("removed_words"))
    n = F.col("n_words")
    return rows.drop("lines").join(removed, "row", "left") \
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0))) \
        .withColumn("base_failed", (n < MIN_WORDS) | (F.col("n_repeat_words") * 100 > n * MAX_REPEATED)) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("removed_words") * 100 < n * max_removed))


def kept_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, without the lines above the limit; all columns stay."""
    def digest(key: Column, text: Column, host: Column) -> Column:
        return F.xxhash64(key, text, host).alias("__digest")

    verdicts = _verdicts(_keyed(docs, key, text, host), MAX_DOCUMENTS, MAX_REMOVED).where("kept") \
        .select(digest(F.col("doc_id"), F.col("digest"), F.col("host")), F.col("removed_lines").alias("__removed")) \
        .dropDuplicates(["__digest"])  # equal rows have equal verdicts
    own = digest(F.col(key).cast("bigint"), F.xxhash64(F.col(text)), F.col(host).cast("string"))
    passed, names = docs.select("*", own).join(verdicts, "__digest").drop("__digest"), docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = batch[text].to_pylist()
            for i, gone in enumerate(batch["__removed"].to_pylist()):
                if gone:
                    gone = set(gone)
                    texts[i] = "\n".join(line for place, line in enumerate(texts[i].split("\n")) if place not in gone)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == text else batch[c] for c in names], names)

    return passed.mapInArrow(cut, docs.schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return quality_verdicts(spark.read.parquet(table_path(source_dir, "documents"))).drop("source", "removed_lines")
