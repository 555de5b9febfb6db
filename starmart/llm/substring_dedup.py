"""Remove passages of fifty words and more that an earlier document already has.

Two documents that share fifty words in a row also share the rarest-looking
eight words among them (the least digest).  Where that digest occurs in several
documents, the windows of fifty words around it are counted too, and only those
that occur more than once are left.  So a passage that very many documents have
is the same in all of them, whatever stands around it, and is sent once per
block of documents.  Passages go to shards by their least digest.  Each shard
builds a compressed full-text index of its passages and reads them
against it, which tells for every window of fifty words the smallest document
that has it.  The answers go back to the documents, where every word that such
a window covers is removed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import (REQUEST_SCHEMA, REQUESTS, KeySpace, answered, ask_totals, document_blocks, raw_texts, stored, totalled,
                                 unpacked)
from starmart.llm.fm_index import PassageIndex
from starmart.llm.hashing import gram_digests, mix, run_digests, words_of
from starmart.session import table_path

WINDOW = 50
_ANCHOR = 8
_WORD_BYTES = 5
_LAST = (1 << 63) - 1
_U = np.uint64


class _Passages:
    """Runs of windows of a block's documents that share their least digest of eight words."""

    def __init__(self, texts: list[bytes]):
        self.words, self.cuts = words_of(texts)
        least, width = gram_digests(self.words, _ANCHOR), 1
        span = WINDOW - _ANCHOR + 1
        while width < span:  # the least of twice as many digests, up to those of a window
            step = min(width, span - width)
            least, width = np.minimum(least[:max(0, len(least) - step)], least[step:]), width + step
        owner = np.searchsorted(self.cuts, np.arange(len(least)), "right") - 1
        inside = np.arange(len(least)) + WINDOW <= self.cuts[owner + 1]
        change = np.ones(len(least), bool)
        change[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | ~inside[:-1]
        first = np.flatnonzero(change & inside)
        ends = np.append(np.flatnonzero(change | ~inside), len(least))
        self.first, self.windows = first, ends[np.searchsorted(ends, first, "right")] - first
        # least digests are small numbers; mixed again, they spread evenly over the shards
        self.owner, self.anchor = owner[first], mix(least[first])

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("first", "windows", "owner", "anchor"):
            setattr(self, name, getattr(self, name)[chosen])

    def window_digests(self) -> np.ndarray:
        """A digest of the words of every window of every passage."""
        at = _gathered(self.first, self.windows)
        return run_digests(self.words, at, np.full(len(at), WINDOW))

    def narrow(self, shared: np.ndarray) -> None:
        """Leave only these windows, given one by one; a gap splits a passage."""
        passage = np.repeat(np.arange(len(self.first)), self.windows)[shared]
        at = _gathered(self.first, self.windows)[shared]
        begin = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(passage, prepend=-1) != 0))
        self.first, self.windows = at[begin], np.diff(begin, append=len(at))
        self.owner, self.anchor = self.owner[passage[begin]], self.anchor[passage[begin]]

    def distinct(self, space: KeySpace, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Equal passages once: an example of each by shard, its least document, and each passage's place."""
        digest = run_digests(self.words, self.first, self.windows + WINDOW - 1)
        shard = (self.anchor >> _U(64 - space.bits)).astype(np.int64)
        order = np.lexsort((doc_ids[self.owner], digest, shard))
        new = np.ones(len(order), bool)
        new[1:] = (digest[order][1:] != digest[order][:-1]) | (shard[order][1:] != shard[order][:-1])
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        return order[new], shard[order[new]], place


def _gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the ranges, one after the other."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _answer_shard(rows: pa.Table) -> pa.Table:
    """The smallest document of every window of a shard's passages."""
    lengths = [np.frombuffer(x.as_buffer(), np.int64) for x in rows["lengths"]]
    docs = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in rows["docs"]])
    raw = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in rows["words"]]).reshape(-1, _WORD_BYTES)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, :_WORD_BYTES] = raw
    words, every = wide.view(_U).ravel(), np.concatenate(lengths)
    # copies of a passage, from any number of blocks, are indexed and read once
    starts = np.cumsum(every) - every
    digest = mix(np.add.reduceat(mix(words + mix(np.arange(len(words), dtype=_U) - np.repeat(starts, every).astype(_U))), starts)
                 + every.astype(_U))
    _, example, kind = np.unique(digest, return_index=True, return_inverse=True)
    least = np.full(len(example), _LAST)
    np.minimum.at(least, kind, docs)
    found = PassageIndex(words[_gathered(starts[example], every[example])], every[example], least, WINDOW).least_owners()
    runs = every[example] - WINDOW + 1
    begin, parts = np.cumsum(runs) - runs, []
    for which in np.split(kind, np.cumsum([len(x) for x in lengths])[:-1]):
        parts.append(found[_gathered(begin[which], runs[which])].tobytes())
    return pa.table({"block": rows["block"], "bucket": rows["bucket"], "least": pa.array(parts, pa.binary())})


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_removed, kept) for every row of ``docs``; ``kept`` is what is left of the text.

    Words are separated by ASCII white space and compared as they are.  A word
    is removed if it lies in fifty consecutive words that also stand in a
    document with a smaller key.  What is left is joined by single blanks.  A
    null text has no words.  Rows with equal keys leave each other alone, and
    rows without a key come after all others.  Other columns are ignored,
    whatever their names.
    """
    blocks = document_blocks(docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")))
    space = KeySpace.of(blocks, 5)

    def ask(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = _Passages(raw_texts(part["text"]))
        order = np.lexsort((found.anchor, found.owner))
        anchor, owner = found.anchor[order], found.owner[order]
        once = np.ones(len(order), bool)
        once[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        return np.unique(space.keys(anchor[once]), return_counts=True)

    def often(digests: np.ndarray, totals: pa.Table) -> np.ndarray:
        """Which of the digests that were asked for occur more than once."""
        keys = space.keys(digests)
        return answered(totals)[np.searchsorted(np.unique(keys), keys)] > 1 if len(keys) else np.empty(0, bool)

    def around_shared(part: pa.Table, totals: pa.Table) -> _Passages:
        found = _Passages(raw_texts(part["text"]))
        found.keep(often(found.anchor, totals))
        return found

    def ask_windows(block: pa.Table, totals: pa.Table) -> pa.Table:
        found = around_shared(unpacked(block["docs"][0].as_buffer()), totals)
        keys, counts = np.unique(space.keys(found.window_digests()), return_counts=True)
        return pa.Table.from_pylist([*space.ask(block["block"][0].as_py(), keys, counts)], REQUEST_SCHEMA)

    anchors = stored(ask_totals(blocks, space, ask).select("block", "bucket", "totals", F.lit(True).alias("anchors")), "anchor-totals")
    windows = totalled(blocks.groupBy("block").cogroup(anchors.groupBy("block")).applyInArrow(ask_windows, REQUESTS), space)
    windows = stored(windows.select("block", "bucket", "totals", F.lit(False).alias("anchors")), "window-totals")
    totals = anchors.unionByName(windows)

    def shared(part: pa.Table, totals: pa.Table) -> tuple[_Passages, np.ndarray]:
        found = around_shared(part, totals.filter(totals["anchors"]))
        found.narrow(often(found.window_digests(), totals.filter(pc.invert(totals["anchors"]))))
        return found, part["key"].fill_null(_LAST).to_numpy()

    def send(block: pa.Table, totals: pa.Table) -> pa.Table:
        found, ids = shared(unpacked(block["docs"][0].as_buffer()), totals)
        example, shard, _ = found.distinct(space, ids)
        lengths, rows = found.windows[example] + WINDOW - 1, []
        cuts = np.flatnonzero(np.diff(shard, prepend=-1)).tolist() + [len(shard)]
        for a, b in zip(cuts, cuts[1:]):
            words = found.words[_gathered(found.first[example[a:b]], lengths[a:b])]
            rows.append({"block": block["block"][0].as_py(), "bucket": int(shard[a]), "lengths": lengths[a:b].tobytes(),
                         "docs": ids[found.owner[example[a:b]]].tobytes(),
                         "words": words.view(np.uint8).reshape(-1, 8)[:, :_WORD_BYTES].tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("lengths", pa.binary()),
                                                     ("docs", pa.binary()), ("words", pa.binary())]))

    asked = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        send, "block bigint, bucket int, lengths binary, docs binary, words binary")
    answers = asked.groupBy("bucket").applyInArrow(_answer_shard, "block bigint, bucket int, least binary")
    back = answers.select("block", "bucket", "least", F.lit(None).cast("binary").alias("totals"), F.lit(None).cast("boolean").alias("anchors")) \
        .unionByName(totals.withColumn("least", F.lit(None).cast("binary")))

    def remove(block: pa.Table, rows: pa.Table) -> pa.Table:
        part = unpacked(block["docs"][0].as_buffer())
        known = rows["least"].is_valid()
        found, ids = shared(part, rows.filter(pc.invert(known)))
        example, _, place = found.distinct(space, ids)
        texts, removed = raw_texts(part["text"]), np.zeros(len(found.words) + 1, np.int64)
        if len(example):
            least = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in rows.filter(known).sort_by("bucket")["least"]])
            runs = found.windows[example]
            begin = np.cumsum(runs) - runs
            at = _gathered(found.first, found.windows)
            earlier = least[_gathered(begin[place], found.windows)] < np.repeat(ids[found.owner], found.windows)
            np.add.at(removed, at[earlier], 1)
            np.add.at(removed, at[earlier] + WINDOW, -1)
        stay, cuts = np.cumsum(removed)[:-1] == 0, found.cuts.tolist()
        kept = []
        for text, a, b in zip(texts, cuts, cuts[1:]):
            kept.append(b" ".join(compress(text.split(), stay[a:b].tolist())).decode())
        lost = np.concatenate([[0], np.cumsum(~stay)])
        return pa.table({"key": part["key"], "n_words": np.diff(found.cuts), "n_removed": lost[found.cuts[1:]] - lost[found.cuts[:-1]],
                         "kept": pa.array(kept, pa.string())})

    return blocks.groupBy("block").cogroup(back.groupBy("block")) \
        .applyInArrow(remove, "key bigint, n_words bigint, n_removed bigint, kept string").withColumnRenamed("key", key)


def deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words removed from every document, and the digest of what is left."""
    return without_repeated_passages(spark.read.parquet(table_path(source_dir, "documents"))) \
        .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
