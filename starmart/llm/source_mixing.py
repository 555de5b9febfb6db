"""Mix sources to target weights with whole copies of documents.

Every source gets a target size; each of its documents is then due the same
number of copies, target / source size, which is seldom whole.  Pivotal
rounding settles the fractions: two documents meet, one passes part of its
fraction to the other at random until one of them is whole, and the rest meets
the next document.  Documents of similar size meet first, so that the words
taken stay near the target.  What is left of each group (one document at most)
meets in a tree: chunks, then size bands, then the whole source.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.blocks import stored
from starmart.llm.hashing import mix
from starmart.session import table_path

WEIGHTS = (3.0, 1.0, 2.0)
#: All targets together, as a multiple of all sizes.
SHARE = 1.5
#: No document is taken more often than this.
MAX_COPIES = 2
#: Documents that meet in one task, about.
CHUNK_ROWS = 50_000

_ROWS = "key bigint, source string, size bigint, row bigint, share double, copies int, band int, chunk bigint"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   limit: float = MAX_COPIES) -> DataFrame:
    """(source, source_size, target) for each source of ``sizes`` (source, size).

    Sources in code point order, null last, take the weights in turn.  A target
    stops at ``limit`` times its source's size; the excess is shared among the
    others by weight until none is above.  Only sums reach the driver.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                     .withColumn("weight", F.get(turn, (order % len(weights)).cast("int"))), "sources")
    most = F.col("source_size") * float(limit)
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * level >= most if full >= 0 else F.lit(False)
        count, fixed, weight = sources.agg(F.count_if(above), F.sum(F.when(above, most)),
                                           F.sum(F.when(~above, F.col("weight")))).first()
        if count == full or not weight:
            break
        level, full = (budget - (fixed or 0)) / weight, count
    target = F.least(F.col("weight") * level, most) if weight else most
    return sources.select("source", "source_size", target.alias("target"))


def settle(share: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, int]:
    """Pivotal rounding of fractions in order; the place of the one left unsettled, or -1.

    The sum of all fractions stays the same and each one keeps its mean.
    """
    share, held = share.copy(), -1
    luck = (mix(seed) >> np.uint64(11)) * 2.0 ** -53
    for i in range(len(share)):
        if not 0 < share[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = share[held], share[i]
        if a + b < 1:
            winner, loser = (held, i) if luck[i] * (a + b) < a else (i, held)
            share[winner], share[loser], held = a + b, 0.0, winner
        else:
            winner, loser = (held, i) if luck[i] * (2 - a - b) < 1 - b else (i, held)
            share[winner], share[loser], held = 1.0, a + b - 1, loser
        if share[held] < 1e-9 or share[held] > 1 - 1e-9:
            share[held], held = round(share[held]), -1
    return share, held


def _settler(last: bool) -> Callable[[pa.Table], pa.Table]:
    """Rounds one group; in the last turn also the fraction that is left, by its mean."""
    def settled(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "ascending"), ("row", "ascending")])
        seed = rows["row"].to_numpy().view(np.uint64) + np.uint64(rows.num_rows)
        share, left = settle(rows["share"].to_numpy(), seed)
        if left >= 0 and last:
            share[left] = float((mix(~seed[left:left + 1])[0] >> np.uint64(11)) * 2.0 ** -53 < share[left])
        return rows.set_column(rows.schema.get_field_index("share"), "share", pa.array(share))
    return settled


def mixed_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                 weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Copies that the mix takes of every row of ``docs``.

    Returns key, source, ``row`` (a digest of key and text), size (words;
    0 for a null text), source_size, target and copies.  Repeated rows are
    documents of their own; rows without a source are one source.  The result
    depends on the rows alone, not on their order or partitions; other columns
    are ignored, whatever their names.
    """
    sizes = stored(docs.select(
        F.col(key).cast("bigint").alias("key"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.col(key).cast("bigint"), F.col(text)).alias("row")), "sizes")
    targets = stored(source_targets(sizes, weights, share), "targets")
    ratio = F.coalesce(F.col("target") / F.col("source_size"), F.lit(0.0))
    chunks = -(-sizes.count() // CHUNK_ROWS)
    same = F.col("source").eqNullSafe(F.col("named"))
    named = targets.withColumnRenamed("source", "named")
    rows = sizes.join(named, same).select(
        "key", "source", "size", "row", (ratio - F.floor(ratio)).alias("share"), F.floor(ratio).cast("int").alias("copies"),
        F.floor(F.log2(F.col("size") + 1)).cast("int").alias("band"), F.pmod("row", F.lit(max(1, chunks))).alias("chunk"))
    done = []
    for group in (["source", "band", "chunk"], ["source", "band"], ["source"]):
        rows = stored(rows.groupBy(*group).applyInArrow(_settler(len(group) == 1), _ROWS), "mixing")
        whole = F.col("share").isin(0.0, 1.0)
        done.append(rows.where(whole))
        rows = rows.where(~whole)
    out = done[0].unionAll(done[1]).unionAll(done[2])
    return out.join(named, same).select(
        F.col("key").alias(key), F.col("source").alias(source), "row", "size", "source_size", "target",
        (F.col("copies") + F.col("share").cast("int")).alias("copies"))


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with every row as often as the mix takes it; all columns stay."""
    turn = Window.partitionBy("__row")
    copies = mixed_copies(docs, key, text, source).select(F.col("row").alias("__row"), F.col("copies").alias("__copies")) \
        .withColumn("__turn", F.row_number().over(turn.orderBy("__copies"))).where("__copies > 0")
    rows = docs.withColumn("__row", F.xxhash64(F.col(key).cast("bigint"), F.col(text))) \
        .withColumn("__turn", F.row_number().over(turn.orderBy(F.col(source))))
    return rows.join(copies, ["__row", "__turn"]) \
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(docs.columns)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, target and taken words of every document."""
    return mixed_copies(spark.read.parquet(table_path(source_dir, "documents"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
