"""Score texts with a word-pair model whose parts are mixed by deleted interpolation.

The chance of a token is a mixture of its share after the token before it, its
share among all tokens, and an even chance for any token.  How much each part
counts depends on how often the token before was seen, in buckets of doubling
frequency.  The mixture weights are learnt by expectation-maximisation on
deleted counts: each training token is predicted from the counts without
itself, which makes every token held-out data in turn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import KeySpace, answered, ask_totals, document_blocks, raw_texts, stored, unpacked
from starmart.llm.hashing import mix, words_of
from starmart.session import table_path

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_END = mix(np.array([0xE2D], _U))[0]
#: Single tokens have digests in the upper half of the key space, pairs in the lower half.
_TOP = _U(1 << 63)
#: Steps for each doubling when chances are grouped to learn the weights.
_GRAIN = 4
TURNS = 100


def _tokens(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests of all tokens and of each with the one before it, and where each text begins."""
    words, cuts = words_of([t.lower() for t in raw_texts(part["text"])])
    tokens = np.insert(words, cuts[1:], _END)
    before = np.concatenate([[_END], tokens[:-1]]) if len(tokens) else tokens
    return tokens | _TOP, mix(before * _STEP ^ tokens) & ~_TOP, cuts + np.arange(len(cuts))


class _Counts:
    """Counts of a block's tokens: itself, after the one before it, and of the one before it."""

    def __init__(self, part: pa.Table, totals: pa.Table, space: KeySpace):
        tokens, pairs, self.bounds = _tokens(part)
        tokens, pairs = space.keys(tokens), space.keys(pairs)
        keys, totals = np.unique(np.concatenate([tokens, pairs])), answered(totals)
        self.own = totals[np.searchsorted(keys, tokens)].astype(np.float64)
        self.pair = totals[np.searchsorted(keys, pairs)].astype(np.float64)
        # every text follows an end, so the first text of a block does too
        end = totals[np.searchsorted(keys, space.keys(np.array([_END | _TOP])))]
        self.context = np.concatenate([end, self.own[:-1]])


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(context, 1)).astype(np.int64)


def mixture_weights(groups: np.ndarray, turns: int = TURNS) -> np.ndarray:
    """Weights (pair, single, even) for each bucket, by expectation-maximisation.

    ``groups`` has the columns bucket, chance after the token before, chance
    alone (both relative to the even chance) and number of tokens.
    """
    weights = np.full((64, 3), 1 / 3)
    for bucket in np.unique(groups[:, 0]).astype(int):
        own = groups[groups[:, 0] == bucket]
        parts = np.column_stack([own[:, 1], own[:, 2], np.ones(len(own))])
        for _ in range(turns):
            share = parts * weights[bucket]
            share /= share.sum(axis=1, keepdims=True)
            weights[bucket] = (share * own[:, 3:]).sum(axis=0) / own[:, 3].sum()
    return np.maximum(weights, 1e-9) / np.maximum(weights, 1e-9).sum(axis=1, keepdims=True)


def language_model_scores(docs: DataFrame, held_out: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every row of ``docs``, learnt from the rows where ``held_out`` is not true.

    Tokens are the words, A-Z in lower case, and one end for each text, so a
    null or empty text is one token.  Returns key, held_out, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (add-one smoothing of
    single tokens) and score, both as log10 of the text's probability.  Without
    training rows every token is unknown.  Repeated rows are texts of their
    own; other columns are ignored, whatever their names.
    """
    blocks = document_blocks(docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"),
                                         F.coalesce(held_out, F.lit(False)).alias("held_out")))
    space = KeySpace.of(blocks, 6)

    def trained(part: pa.Table, bounds: np.ndarray) -> np.ndarray:
        return np.repeat(~part["held_out"].to_numpy(), np.diff(bounds))

    def ask(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens, pairs, bounds = _tokens(part)
        both = space.keys(np.concatenate([tokens, pairs]))
        keys, place = np.unique(both, return_inverse=True)
        return keys, np.bincount(place, np.tile(trained(part, bounds), 2), len(keys))

    totals = stored(ask_totals(blocks, space, ask), "token-totals")
    half = 1 << (space.bits - 1)
    kinds, mass = (x or 0 for x in totals.where(F.col("bucket") >= half).agg(F.sum("kinds"), F.sum("mass")).first())
    even = 1 / (kinds + 1)
    together = blocks.groupBy("block").cogroup(totals.select("block", "bucket", "totals").groupBy("block"))

    def group(block: pa.Table, totals: pa.Table) -> pa.Table:
        part = unpacked(block["docs"][0].as_buffer())
        counts = _Counts(part, totals, space)
        use = trained(part, counts.bounds)
        context = counts.context[use]
        with np.errstate(divide="ignore", invalid="ignore"):
            pair = np.where(context > 1, (counts.pair[use] - 1) / (context - 1), 0) / even
            alone = (counts.own[use] - 1) / max(mass - 1, 1) / even
            steps = [np.where(p > 0, np.round(np.log2(p) * _GRAIN), -2000).astype(np.int64) + 2000 for p in (pair, alone)]
        found, often = np.unique((_bucket(context) << 26) | (steps[0] << 13) | steps[1], return_counts=True)
        return pa.table({"cell": found, "n": often})

    # cells are 64 buckets by some hundred steps for each chance, however large the corpus
    found = together.applyInArrow(group, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells = np.column_stack([found["cell"].to_numpy(), found["n"].to_numpy()])
    steps = np.stack([(cells[:, 0] >> 13) & 8191, cells[:, 0] & 8191], axis=1)
    chances = np.where(steps > 0, 2.0 ** ((steps - 2000) / _GRAIN), 0)
    weights = mixture_weights(np.column_stack([cells[:, 0] >> 26, chances, cells[:, 1]]))

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        part = unpacked(block["docs"][0].as_buffer())
        counts = _Counts(part, totals, space)
        mixed = weights[_bucket(counts.context)]
        chance = mixed[:, 0] * counts.pair / np.maximum(counts.context, 1) + mixed[:, 1] * counts.own / max(mass, 1) + mixed[:, 2] * even
        base = np.log10((counts.own + 1) / (mass + kinds + 1))
        first = counts.bounds[:-1]
        return pa.table({"key": part["key"], "held_out": part["held_out"], "n_tokens": np.diff(counts.bounds),
                         "n_known": np.add.reduceat((counts.own > 0).astype(np.int64), first),
                         "train_tokens": np.full(len(first), mass, np.int64),
                         "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(np.log10(chance), first)})

    return together.applyInArrow(score, "key bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                                        "train_tokens bigint, base_score double, score double").withColumnRenamed("key", key)


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by their ids, is held out."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select(
        "doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 7 == 2).alias("held_out"))
    return language_model_scores(docs, "held_out")
