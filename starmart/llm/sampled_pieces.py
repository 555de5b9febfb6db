"""Sampled SentencePiece segmentations, and decoding that restores every text.

A text can be cut into the pieces of a vocabulary in many ways, which form a
lattice.  Forward filtering sums the weights of all ways that lead to each
place; backward sampling then walks from the end and draws each piece in
proportion.  The draws depend on the row's key and the seed alone, so a text
is cut the same way in every run, and differently under another seed.

Pieces never span the start of a blank or a line end, so the lattice falls
into short stretches; each distinct stretch of a batch is filtered once and
sampled for all its places together.  A run of more than 512 characters
without a blank or line end is cut into stretches of that length, so that its
parts are worked on side by side too.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import sliced
from starmart.llm.hashing import mix
from starmart.session import table_path

MODEL = "piece_bpe_32k.model"
_U = np.uint64
_BLANK, _LOWER = 0x2581, 0x20
_STEP = _U(0x9E3779B97F4A7C15)
#: Longest stretch of characters that has one lattice.
STRETCH = 512
#: Characters whose lattices are in memory together.
_TOGETHER = 1_500_000


class Vocabulary:
    """Pieces of a model with byte fallback, ready for bulk look-up.

    Piece scores of merge-based models are ranks, not probabilities; a piece
    of rank r weighs 1 / (r + 2) ** sharpness.
    """

    def __init__(self, pieces: list[str], scores: list[float], normal: list[bool], sharpness: float = 1.0):
        self.bytes = np.zeros(256, np.int32)
        pool = []
        known: dict[str, tuple[int, float]] = {}
        for i, piece in enumerate(pieces):
            if normal[i]:
                if any(a != "▁" and b == "▁" for a, b in zip(piece, piece[1:])) or "\n" in piece and len(piece) > 1:
                    raise ValueError(f"piece {i} spans the start of a blank or a line end")
                known[piece] = (i, -sharpness * np.log(2 - scores[i]))
                pool.append(piece.replace("▁", " ").encode())
            elif piece.startswith("<0x"):
                self.bytes[int(piece[3:5], 16)] = i
                pool.append(bytes([int(piece[3:5], 16)]))
            else:
                pool.append(b"")
        self.longest = max(map(len, known))
        self.size = np.array([len(p) for p in pool])
        self.start = np.cumsum(self.size) - self.size
        self.pool = np.frombuffer(b"".join(pool), np.uint8)
        self.powers = np.multiply.accumulate(np.full(self.longest, int(_STEP), _U))
        heads = {p[:n] for p in known for n in range(1, len(p) + 1)}
        table = sorted((int((self.codes(np.array([*map(ord, h)])) * self.powers[:len(h)]).sum()),
                        *known.get(h, (-1, -np.inf))) for h in heads)
        self.heads, self.ids, self.weights = (np.array(c, t) for c, t in zip(zip(*table), (_U, np.int32, np.float32)))
        if len(np.unique(self.heads)) < len(heads):
            raise ValueError("two pieces share a digest")
        self.fallback = np.float32(min(w for _, w in known.values()) - 5)

    @staticmethod
    def codes(chars: np.ndarray) -> np.ndarray:
        return mix(chars.astype(_U) + _U(1))

    @classmethod
    def load(cls, path: str, sharpness: float = 1.0) -> "Vocabulary":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
                   [not s for s in special], sharpness)

    def encode(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in one array, and where each text's pieces begin."""
        if not any(texts):
            return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        chars = np.frombuffer("".join(f" {t}" if t else "" for t in texts).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(t) + 1 if t else 0 for t in texts])
        begins = np.cumsum(sizes) - sizes
        blank, line = chars == _LOWER, chars == 10
        cut = np.empty(len(chars), bool)
        cut[0] = True
        cut[1:] = blank[1:] & ~blank[:-1] | line[1:] | line[:-1]
        cut[begins[sizes > 0]] = True
        first = np.flatnonzero(cut)
        first = np.flatnonzero((np.arange(len(chars)) - np.repeat(first, np.diff(first, append=len(chars)))) % STRETCH == 0)
        lengths = np.diff(first, append=len(chars))
        # a piece's blank is not the same as its sign in the text
        chars = np.where(blank, _BLANK, np.where(chars == _BLANK, 0x110000, chars))
        owner = np.searchsorted(begins, first, "right") - 1
        while (empty := sizes[owner] == 0).any():
            owner[empty] -= 1
        state = mix(seeds[owner] + (first - begins[owner]).astype(_U) * _STEP)
        edges = [*np.flatnonzero(np.diff(first // _TOGETHER, prepend=-1)).tolist(), len(first)]
        parts = [self._cut(chars[first[a]:first[b - 1] + lengths[b - 1]], lengths[a:b], state[a:b], owner[a:b])
                 for a, b in zip(edges, edges[1:])]
        ids, text = map(np.concatenate, zip(*parts))
        return ids, np.searchsorted(text, np.arange(len(texts) + 1))

    def _cut(self, chars: np.ndarray, lengths: np.ndarray, state: np.ndarray,
             owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled pieces of adjoining stretches, and the text that each piece belongs to."""
        first, codes = np.cumsum(lengths) - lengths, self.codes(chars)
        kinds = np.add.reduceat(codes * mix((np.arange(len(chars)) - np.repeat(first, lengths)).astype(_U) + _STEP), first)
        _, example, kind = np.unique(kinds, return_index=True, return_inverse=True)
        nodes, chance, ids = self._filtered(chars, codes, first[example], lengths[example])
        return self._sampled(nodes[kind], lengths, state, chance, ids, owner)

    def _filtered(self, chars: np.ndarray, codes: np.ndarray, first: np.ndarray,
                  lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward filtering: for each place, the chance of each length of the piece that ends there."""
        order = np.argsort(-lengths, kind="stable")
        lengths, first = lengths[order], first[order]
        nodes = np.cumsum(lengths + 1) - lengths - 1
        total, width = int((lengths + 1).sum()), min(self.longest, int(lengths[0]))
        weight = np.full((total, width), -np.inf, np.float32)
        ids = np.full((total, width), -1, np.int32)
        offset = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        place, node = np.repeat(first, lengths) + offset, np.repeat(nodes, lengths) + offset
        room, digest = np.repeat(lengths, lengths) - offset, np.zeros(len(place), _U)
        weight[node + 1, 0], ids[node + 1, 0] = self.fallback, -1 - chars[place].astype(np.int64)
        for n in range(width):  # pieces of n + 1 characters from every place that still can begin one
            digest = digest + codes[place + n] * self.powers[n]
            at = np.minimum(np.searchsorted(self.heads, digest), len(self.heads) - 1)
            alive = self.heads[at] == digest
            hit = alive & (self.ids[at] >= 0)
            weight[node[hit] + n + 1, n], ids[node[hit] + n + 1, n] = self.weights[at[hit]], self.ids[at[hit]]
            alive &= room > n + 1
            place, node, room, digest = place[alive], node[alive], room[alive], digest[alive]
        total_to = np.zeros(total, np.float32)
        for j in range(1, int(lengths[0]) + 1):
            here = nodes[:np.searchsorted(-lengths, -j, "right")] + j
            back = min(j, width)
            ways = weight[here, :back] + total_to[here[:, None] - 1 - np.arange(back)]
            top = ways.max(axis=1, keepdims=True)
            sums = np.cumsum(np.exp(ways - top), axis=1)
            total_to[here] = top[:, 0] + np.log(sums[:, -1])
            weight[here, :back] = sums / sums[:, -1:]
            weight[here, back:] = 1
        by_kind = np.empty_like(nodes)
        by_kind[order] = nodes
        return by_kind, weight, ids

    def _sampled(self, start: np.ndarray, place: np.ndarray, state: np.ndarray, chance: np.ndarray,
                 ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward sampling of every stretch from its end; byte pieces where no piece fits."""
        live, place, drawn, count = np.arange(len(start)), place.copy(), [], np.zeros(len(start), np.int64)
        while len(live):
            node = start[live] + place[live]
            state[live] = mix(state[live] + _STEP)
            luck = ((state[live] >> _U(41)) * 2.0 ** -23).astype(np.float32)
            length = (chance[node] <= luck[:, None]).sum(axis=1)
            drawn.append((live, ids[node, length]))
            place[live] -= length + 1
            count[live] += 1
            live = live[place[live] > 0]
        end, out = np.cumsum(count), np.empty(int(count.sum()), np.int64)
        for step, (which, piece) in enumerate(drawn):
            out[end[which] - 1 - step] = piece
        text = np.repeat(owner, count)
        if (out < 0).any():
            plain = np.where(out < 0, -1 - out, 0)
            spelled = [b"" if p >= 0 else chr(_BLANK if c == 0x110000 else 0x20 if c == _BLANK else c).encode()
                       for p, c in zip(out[out < 0].tolist(), plain[out < 0].tolist())]
            sizes = np.ones(len(out), np.int64)
            sizes[out < 0] = [len(s) for s in spelled]
            text, missing = np.repeat(text, sizes), np.repeat(out < 0, sizes)
            out = np.repeat(out, sizes)
            out[missing] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        return out.astype(np.int32), text

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of the pieces ``ids[bounds[i]:bounds[i + 1]]``."""
        sizes = self.size[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        raw = self.pool[np.repeat(self.start[ids] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        cuts = ends[bounds].tolist()
        return [raw[a:b].decode(errors="replace")[1:] for a, b in zip(cuts, cuts[1:])]


def _pieces(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.ListArray:
    ids, bounds = vocabulary.encode([t or "" for t in batch["text"].to_pylist()], batch["seed"].to_numpy().view(_U))
    missing = np.append(batch["text"].is_null().to_numpy(False), False)
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32), mask=missing), pa.array(ids))


def _texts(lists: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    sizes = np.nan_to_num(lists.value_lengths().to_numpy(False)).astype(np.int64)
    texts = vocabulary.decode(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
    return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(False))


def _seeded(docs: DataFrame, key: str, text: str, seed: int) -> DataFrame:
    return docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"),
                       F.xxhash64(F.lit(seed), F.col(key).cast("bigint")).alias("seed"))


def encoded(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text",
            seed: int = 0) -> DataFrame:
    """(key, pieces) for every row of ``docs``: a sampled segmentation of its whole text.

    A null text has null pieces, an empty one none.  Rows with equal keys and
    texts get equal pieces; other columns are ignored, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a fixed table of some megabytes

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1_500_000):
            yield pa.RecordBatch.from_arrays([batch["key"], _pieces(batch, shared.value)], ["key", "pieces"])

    return _seeded(docs, key, text, seed).mapInArrow(encode, "key bigint, pieces array<int>").withColumnRenamed("key", key)


def decoded(rows: DataFrame, vocabulary: Vocabulary, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """``rows`` with the column ``text`` restored from ``pieces``; null stays null."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in rows.columns if c != text]
    schema = rows.select(*kept, F.lit("").cast("string").alias(text)).schema
    schema[text].nullable = True

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), _texts(batch[pieces], shared.value)], [*kept, text])

    return rows.mapInArrow(decode, schema)


def segmented(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text",
              seed: int = 0) -> DataFrame:
    """(key, pieces, text): what ``encoded`` gives, and the text that these pieces decode to.

    One pass does both, so a task needs one Python worker and not two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1_500_000):
            pieces = _pieces(batch, shared.value)
            yield pa.RecordBatch.from_arrays([batch["key"], pieces, _texts(pieces, shared.value)], ["key", "pieces", "text"])

    return _seeded(docs, key, text, seed).mapInArrow(both, "key bigint, pieces array<int>, text string") \
        .withColumnsRenamed({"key": key, "text": text})


def tokenizer_path(folder: str | None = None) -> str:
    """The model's path in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def sampled_segmentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampled pieces of every document, with the digest of the text that they decode to."""
    vocabulary = Vocabulary.load(tokenizer_path())
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return segmented(docs, vocabulary).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("decoded_sha256"))
