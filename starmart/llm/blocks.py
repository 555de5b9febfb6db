"""Blocks of whole documents, and exact corpus-wide counts brought back to them.

Counting every n-gram of a corpus with one row per n-gram spends most of its
time on rows.  Here documents are stored in compressed blocks of some
megabytes; each block asks for the totals of its distinct n-gram digests with
one row per range of digests, the ranges are summed, and the answers go back
to the block in the order in which it asked.  Every digest of every document
takes part, a frequent n-gram is one entry per block, and no table of all
n-grams is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starmart.plans.staging import Stage
from starmart.session import scratch_path

BLOCK_BYTES = 6_000_000
REQUESTS = "block bigint, bucket int, keys binary, counts binary"
REQUEST_SCHEMA = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
TOTALS = "block bigint, bucket int, totals binary, kinds bigint, mass bigint"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared folder and read back: later steps start from the files."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES, stage: Stage | None = None) -> DataFrame:
    """Store (block, docs): compressed Arrow streams of about ``block_bytes`` each.

    ``docs`` keeps all its columns; the blocks are written once to the shared
    folder, so their numbers and contents stay the same in every later step.
    With a ``stage`` they are removed when it ends.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in sliced(batches, block_bytes):
            yield pa.RecordBatch.from_pydict({"block": [number], "docs": [_compressed(part)]})
            number += 1

    blocks = docs.mapInArrow(pack, "block bigint, docs binary")
    return stage.put("blocks", blocks) if stage else stored(blocks, "blocks")


def sliced(batches: Iterator[pa.RecordBatch], size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, so that work on whole texts stays small."""
    for batch in batches:
        step = max(1, int(batch.num_rows * min(1, size / max(batch.nbytes, 1))))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def _compressed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.Table:
    """The documents of one block."""
    return pa.ipc.open_stream(data).read_all()


@dataclass(frozen=True)
class KeySpace:
    """How digests are cut into ranges (buckets) and keys of ``width`` bytes within them.

    There is a bucket for every few blocks, so a bucket holds about as many
    keys at every size of corpus.  Keys get narrower where there are so many
    buckets that both would not fit 64 bits.
    """

    bits: int
    width: int

    @classmethod
    def of(cls, blocks: DataFrame, width: int, blocks_per_bucket: int = 2) -> "KeySpace":
        bits = max(4, (blocks.count() // blocks_per_bucket).bit_length())
        return cls(bits, min(width, (64 - bits) // 8))

    def keys(self, digests: np.ndarray) -> np.ndarray:
        return digests >> np.uint64(64 - self.bits - 8 * self.width)

    def ask(self, block: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[dict]:
        """Request rows of one block for its sorted distinct keys."""
        edges = np.arange((1 << self.bits) + 1, dtype=np.float64) * 2.0 ** (8 * self.width)
        cuts = np.searchsorted(keys, edges[:-1].astype(np.uint64)).tolist() + [len(keys)]
        raw = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :self.width]
        for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                yield {"block": block, "bucket": bucket, "keys": raw[a:b].tobytes(),
                       "counts": packed(counts[a:b])}


def packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 with no more bytes each than the greatest needs, after one byte that says how many."""
    most = int(numbers.max(initial=0))
    width = next(w for w in (1, 2, 4, 8) if most < 1 << 8 * w)
    return bytes([width]) + numbers.astype(f"<u{width}").tobytes()


def numbers_of(data: pa.Buffer) -> np.ndarray:
    """What ``packed`` was given."""
    width = data[0]
    return np.frombuffer(data, f"<u{width}", offset=1).astype(np.int64)


def ask_totals(blocks: DataFrame, space: KeySpace,
               digests: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Corpus totals of every block's digests, as rows (block, bucket, totals, kinds, mass).

    ``kinds`` (distinct keys that were counted) and ``mass`` (the sum of their
    counts) stand in one row of each bucket and are 0 in the others.

    ``digests(docs)`` gives a block's sorted distinct keys and their counts.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch["block"].to_pylist(), batch["docs"]):
                keys, counts = digests(unpacked(data.as_buffer()))
                yield pa.RecordBatch.from_pylist(list(space.ask(block, keys, counts)), REQUEST_SCHEMA)

    return totalled(blocks.mapInArrow(ask, REQUESTS), space)


def totalled(requests: DataFrame, space: KeySpace) -> DataFrame:
    """The answers to all requests, bucket by bucket."""
    def answer(rows: pa.Table) -> pa.Table:
        keys = [_widened(k.as_buffer(), space.width) for k in rows["keys"]]
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.zeros(len(found), np.int64)
        np.add.at(totals, place, np.concatenate([numbers_of(c.as_buffer()) for c in rows["counts"]]))
        once = np.zeros((2, len(keys)), np.int64)
        once[:, 0] = np.count_nonzero(totals), totals.sum()
        parts = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": rows["block"], "bucket": rows["bucket"],
                         "totals": pa.array([packed(p) for p in parts], pa.binary()),
                         "kinds": once[0], "mass": once[1]})

    return requests.groupBy("bucket").applyInArrow(answer, TOTALS)


def _widened(data: pa.Buffer, width: int) -> np.ndarray:
    narrow = np.frombuffer(data, np.uint8).reshape(-1, width)
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, :width] = narrow
    return wide.view("<u8").ravel()


def answered(rows: pa.Table, column: str = "totals") -> np.ndarray:
    """A block's totals in the order of its sorted distinct keys."""
    if not rows.num_rows:
        return np.empty(0, np.int64)
    rows = rows.sort_by("bucket")
    return np.concatenate([numbers_of(t.as_buffer()) for t in rows[column]])


def raw_texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Texts as UTF-8, with null as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]
