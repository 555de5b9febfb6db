"""Similarity join of documents on their sets of word n-grams.

Two documents link when the Jaccard similarity of their sets of distinct
5-word shingles is at least 0.75.  The join finds every such link without
comparing all pairs:

* documents with equal sets form one class and take part once;
* shingles are ordered from the rarest to the most frequent in the corpus; two
  sets that are similar enough share a shingle within their first ones
  (*prefix filter*), so only prefixes are joined, and shingles of a single
  document are left out;
* joined pairs must have close sizes (*length filter*) and enough room for the
  overlap after the shared shingle (*positional filter*); what is left is
  compared range by range (*suffix filter*) and then in full, once per pair.

Large groups of near copies would make a pair of every two members.  So each
shingle's members are first compared with a few common members, and those left
outside its largest group with some other members of that group, more each time
while this merges groups.  After that only pairs that are still in
different groups are compared, which loses no link between groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import KeySpace, answered, ask_totals, document_blocks, raw_texts, stored, unpacked
from starmart.llm.components import connected_components
from starmart.llm.hashing import gram_digests, mix, words_of
from starmart.plans.staging import Stage
from starmart.session import table_path

SHINGLE_WORDS = 5
#: Links need a similarity of at least this many hundredths.
SIMILARITY = 75
#: Members of a shingle that all others are compared with at first.
COMMON_MEMBERS = 16
#: Comparing with common members goes on while at most this share of the pairs in different groups is left each time.
WORTH_A_TURN = 0.75
_SET_BYTES = 5

_SETS = """doc_id bigint, n_shingles bigint, class bigint, grams binary,
    prefix array<struct<gram: bigint, place: int>>"""


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    similarity: int = SIMILARITY) -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key that links lead to, the row's own
    included.  Words are separated by ASCII white space and A-Z are
    lower-cased.  A text with fewer than five words is one shingle; a null text
    or one without words has no shingles and links with nothing.  Repeated rows
    are documents with equal sets.  A row without a key takes part, but gives
    its name to no component; if no row of a component has a key, the component
    is null.  Other columns are ignored, whatever their names.
    """
    sets = shingle_sets(docs.select(F.col(key).cast("bigint").alias("doc_id"),
                                    F.col(text).alias("text")), similarity)
    classes = sets.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("first_id"))
    members = linked_classes(sets, similarity)
    named = classes.join(members, classes["class"] == members["node"], "left") \
        .select("class", "first_id", F.coalesce("component", "class").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "component").select("class", "component_id")
    alone = F.col("n_shingles") == 0
    # rows without shingles have no class; spread them instead of sending all to one task
    return sets.select("doc_id", "n_shingles", F.when(alone, F.xxhash64("doc_id")).otherwise(F.col("class")).alias("class")) \
        .join(named, "class", "left") \
        .select(F.col("doc_id").alias(key), "n_shingles",
                F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _shingles(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle digests of every text."""
    words, cuts = words_of([t.lower() for t in texts])
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(gram_digests(words[a:b], SHINGLE_WORDS))
        else:
            yield gram_digests(words[a:b], b - a) + np.uint64(b - a) if b > a else words[:0]


def shingle_sets(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Every document's class and the shared shingles of its prefix, rarest first.

    ``grams`` (the whole set) is kept only where the prefix holds a shingle
    that another document has too: all other documents cannot link.
    """
    with Stage(docs.sparkSession, "shingles") as stage:
        return stored(_shingle_sets(document_blocks(docs, stage=stage), similarity), "shingle-sets")


def _shingle_sets(blocks: DataFrame, similarity: int) -> DataFrame:
    space = KeySpace.of(blocks, 4)

    def frequencies(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = [*_shingles(raw_texts(part["text"]))]
        return np.unique(space.keys(np.concatenate(found)), return_counts=True)

    def prefixes(block: pa.Table, totals: pa.Table) -> pa.Table:
        part = unpacked(block["docs"][0].as_buffer())
        found = [*_shingles(raw_texts(part["text"]))]
        keys, totals = np.unique(space.keys(np.concatenate(found))), answered(totals)
        classes, sets, firsts, places = [], [], [], []
        for grams in found:
            n, own, rare = len(grams), None, np.empty(0, np.uint64)
            shared = np.empty(0, np.int64)
            if n:
                often = totals[np.searchsorted(keys, space.keys(grams))]
                order = (np.minimum(often, 65535).astype(np.uint64) << np.uint64(47)) | (grams >> np.uint64(17))
                order.sort()
                order = order[:n - (similarity * n + 99) // 100 + 1]
                shared = np.flatnonzero(order >> np.uint64(47) > 1)
                rare = order[shared]
                if len(shared):
                    own = (grams >> np.uint64(64 - 8 * _SET_BYTES)).astype("<u8").view(np.uint8) \
                        .reshape(-1, 8)[:, :_SET_BYTES].tobytes()
            classes.append(int((np.add.reduce(mix(grams)) ^ np.uint64(n)).view(np.int64)) if n else None)
            sets.append(own)
            firsts.append(rare.view(np.int64))
            places.append(shared.astype(np.int32))
        prefix = pa.StructArray.from_arrays([pa.array(np.concatenate(firsts)), pa.array(np.concatenate(places))], ["gram", "place"])
        cuts = np.concatenate([[0], np.cumsum([len(p) for p in places])]).astype(np.int32)
        return pa.table({"doc_id": part["doc_id"], "n_shingles": pa.array([len(g) for g in found], pa.int64()),
                         "class": pa.array(classes, pa.int64()), "grams": pa.array(sets, pa.binary()),
                         "prefix": pa.ListArray.from_arrays(cuts, prefix)})

    totals = ask_totals(blocks, space, frequencies)
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(prefixes, _SETS)


def linked_classes(sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """(node, component) of all classes that link with another class."""
    with Stage(sets.sparkSession, "links") as stage:
        return _linked_classes(sets, similarity, stage)


def _linked_classes(sets: DataFrame, similarity: int, stage: Stage) -> DataFrame:
    one = sets.where("grams is not null").groupBy("class", "n_shingles") \
        .agg(F.any_value("grams").alias("grams"), F.any_value("prefix").alias("prefix"))
    one = stage.put("classes", one)
    posts = one.select("class", F.col("n_shingles").alias("n"), F.explode("prefix").alias("p")) \
        .select("class", "n", "p.gram", "p.place")
    firsts = posts.groupBy("gram", F.pmod("class", F.lit(COMMON_MEMBERS))) \
        .agg(F.min(F.struct("class", "n", "place")).alias("o"), F.count("*").alias("members")) \
        .groupBy("gram").agg(F.collect_list("o").alias("firsts"), F.sum("members").alias("members")) \
        .where("members > 1").drop("members")
    near = F.filter("firsts", lambda o: (o["class"] != F.col("class"))
                    & _close(F.col("n"), F.col("place"), o["n"], o["place"], similarity))
    posts = stage.put("members", posts.join(firsts, "gram")
                      .select("gram", "class", "n", "place", near["class"].alias("near")))
    whole = one.select("class", "grams")

    pairs = posts.where(F.size("near") > 0).groupBy("class") \
        .agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")) \
        .select(F.col("class").alias("x"), F.explode("near").alias("y"))
    links = stage.put("links", verified(_once(pairs), whole, similarity))

    # members of different groups are compared with some of each shingle's largest group, more each time, while that merges groups
    before, turn = None, 0
    while True:
        groups = connected_components(links)
        apart = posts.join(groups, posts["class"] == groups["node"], "left") \
            .select("gram", "class", "n", "place", F.coalesce("component", "class").alias("part"))
        several = stage.put(f"several-{turn}", _several_groups(apart))
        apart = stage.put(f"apart-{turn}", apart.join(several.select("gram", "largest"), "gram"))
        members, left = several.agg(F.sum("members"), F.sum("pairs")).first()
        if not left or left <= COMMON_MEMBERS * members or (before is not None and left > WORTH_A_TURN * before):
            break
        before, turn = left, turn + 1
        more = verified(_once(_with_largest_group(apart, turn, similarity)), whole, similarity)
        links = links.unionByName(stage.put(f"links-{turn}", more))
        posts = apart.drop("part", "largest")

    # what is still apart: the smaller set against sets as large as its filters allow
    largest = F.floor((F.col("n") - F.col("place")) * (100 + similarity) / similarity) - F.col("n")
    x = apart.where(largest >= F.col("n")).withColumn("size", F.explode(F.sequence(_size(F.col("n")), _size(largest)))).alias("x")
    y = apart.withColumn("size", _size(F.col("n"))).alias("y")
    pairs = x.join(y, F.expr("x.gram = y.gram and x.size = y.size and x.part <> y.part and x.n <= y.n")
                   & _close(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place"), similarity)) \
        .select(F.col("x.class").alias("x"), F.col("y.class").alias("y"))
    more = verified(_once(pairs), whole, similarity)
    return connected_components(links.select("a", "b").union(more.select("a", "b")))


def _several_groups(posts: DataFrame) -> DataFrame:
    """Shingles with members of several groups (``part``): the largest one, and how many pairs lie in different ones."""
    held = posts.groupBy("gram", "part").agg(F.count("*").alias("n"))
    return held.groupBy("gram").agg(F.max_by("part", F.struct("n", "part")).alias("largest"), F.sum("n").alias("members"),
                                    F.sum(F.col("n") * F.col("n")).alias("same")) \
        .select("gram", "largest", "members", F.expr("(members * members - same) div 2").alias("pairs")).where("pairs > 0")


def _with_largest_group(apart: DataFrame, turn: int, similarity: int) -> DataFrame:
    """Pairs of each member outside its shingle's largest group and some members of that group, four times as many each ``turn``."""
    chance = F.xxhash64("class", "gram", F.lit(turn))
    common = apart.where("part = largest").groupBy("gram", F.pmod(chance, F.lit(COMMON_MEMBERS * 4 ** turn))) \
        .agg(F.min(F.struct(chance.alias("chance"), "class", "n", "place")).alias("o")) \
        .groupBy("gram").agg(F.collect_list("o").alias("common"))
    near = F.filter("common", lambda o: _close(F.col("n"), F.col("place"), o["n"], o["place"], similarity))
    return apart.where("part <> largest").join(common, "gram").select(F.col("class").alias("x"), near["class"].alias("near")) \
        .groupBy("x").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")).select("x", F.explode("near").alias("y"))


def _size(n: Column) -> Column:
    """A number that sets of about equal size share; it rises by one with every twentieth more."""
    return F.floor(F.log(n.cast("double")) * 20)


def _close(n: Column, place: Column, other_n: Column, other_place: Column, similarity: int) -> Column:
    """Length filter and positional filter for two sets that share a shingle at these places."""
    return ((F.least(n, other_n) * 100 >= F.greatest(n, other_n) * similarity)
            & (F.least(n - place, other_n - other_place) * (100 + similarity) >= (n + other_n) * similarity))


def _once(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def verified(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough, with their overlap."""
    both = pairs.join(sets.select(F.col("class").alias("a"), F.col("grams").alias("x")), "a") \
        .join(sets.select(F.col("class").alias("b"), F.col("grams").alias("y")), "b").select("a", "b", "x", "y")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlap = [_overlap(_values(x.as_buffer()), _values(y.as_buffer()), similarity)
                       for x, y in zip(batch["x"], batch["y"])]
            out = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(overlap, pa.int64())],
                                             ["a", "b", "overlap"])
            yield out.filter(pa.array([o > 0 for o in overlap], pa.bool_()))

    return both.mapInArrow(check, "a bigint, b bigint, overlap bigint")


def _values(data: pa.Buffer) -> np.ndarray:
    narrow = np.frombuffer(data, np.uint8).reshape(-1, _SET_BYTES)
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, :_SET_BYTES] = narrow
    return wide.view("<u8").ravel()


def _overlap(x: np.ndarray, y: np.ndarray, similarity: int) -> int:
    """Size of the intersection, or 0 if the sets are not similar enough."""
    n = len(x) + len(y)
    # suffix filter: ranges that hold different numbers of values cannot overlap in full
    steps = x[::max(1, len(x) // 16)]
    apart = np.abs(np.diff(np.searchsorted(x, steps), append=len(x))
                   - np.diff(np.searchsorted(y, steps), append=len(y))).sum()
    if (n - apart) * (100 + similarity) < 2 * n * similarity:
        return 0
    both = np.sort(np.concatenate([x, y]))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common if common * (100 + similarity) >= n * similarity else 0


def distinct_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest key; all columns stay.

    Of repeated rows one stays.  Rows without a key stay only where no row of
    their group has one.
    """
    late = F.shiftrightunsigned(F.xxhash64(F.col(text)), 2) + F.lit(1 << 61)  # after all usual keys
    keyed = docs.withColumn("__key", F.coalesce(F.col(key).cast("bigint"), late))
    kept = near_duplicates(keyed, "__key", text).where("__key = component_id").select("__key").distinct()
    return keyed.join(kept, "__key", "left_semi").withColumn("__text", F.xxhash64(text)) \
        .dropDuplicates(["__key", "__text"]).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(table_path(source_dir, "documents")))
