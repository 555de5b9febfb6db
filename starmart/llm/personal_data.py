"""Personal data in texts: plain patterns, and contexts learnt from what they find.

E-mail addresses, IPv4 addresses, card numbers and phone numbers in their usual
form are the seeds.  The words around a seed are a lexical pattern ("call me on
_").  Patterns and the values that they stand next to form a graph that is
scored in turns: a pattern is as good as the share of its values that are
believed to be of one kind, a value is as good as the patterns that it stands
in.  Values that are no seeds (a phone number without country code, an address
spelled "name at host dot com") become spans when good patterns vouch for them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import sliced, stored
from starmart.session import shared_dir, table_path

KINDS = ["email", "ip", "card", "phone"]
#: A pattern needs this many different values and this share of one kind.
MIN_VALUES = 5
MIN_SCORE = 0.8
TURNS = 3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_SPELLED = re.compile(r"( at |\s?[\[(]at[\])]\s?)[A-Za-z0-9-]+(?:(?: dot |\s?[\[(]dot[\])]\s?)[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[+0-9][ ().0-9+-]+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9])")
_NO_DIGIT = re.compile("[^0-9]")
_EDGE = ".,;:!?\"'()[]<>"

_SPAN = "struct<kind: int, start: int, end: int>"
_FOUND = "struct<start: int, end: int, value: bigint, kind: int, patterns: array<bigint>>"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) < 256


def _addresses(text: str, tail: re.Pattern) -> Iterator[tuple[int, int]]:
    """Spans of a local part followed by ``tail``, which never begins within one."""
    last = 0
    for m in tail.finditer(text):
        low = max(last, text.rfind("@", last, m.start()) + 1)
        start = low + len(text[low:m.start()].rstrip(_LOCAL))
        if start < m.start():
            yield start, m.end()
            last = m.end()


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of personal data in its usual form, by kind and place.

    Leftmost and without overlap within a kind; the kind is a place in KINDS.
    """
    spans = [(0, a, b) for a, b in _addresses(text, _DOMAIN)] if "@" in text else []
    for run in _DIGITS.finditer(text):
        part, at = run[0], run.start()
        if len(part) < 7:
            continue
        spans += [(1, at + m.start(), at + m.end()) for m in _IP.finditer(part) if all(map(_small, m[0].split(".")))]
        for m in _CARD.finditer(part):
            if m.end() - m.start() >= 16:
                digits = _NO_DIGIT.sub("", m[0])
                if 16 <= len(digits) <= 19 and _luhn(digits):
                    spans.append((2, at + m.start(), at + m.end()))
        if "+" in part:
            spans += [(3, at + m.start(), at + m.end()) for m in _PHONE.finditer(part)
                      if 8 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans)


def _candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Places that could hold personal data in another form."""
    found = [*_addresses(text, _SPELLED)] if "dot" in text else []
    for run in _DIGITS.finditer(text):
        if len(run[0]) >= 7:
            found += [(run.start() + m.start(), run.start() + m.end()) for m in _NUMBER.finditer(run[0])]
    taken = sorted((a, b) for _, a, b in known)
    free, i = [], 0
    for a, b in sorted(found):
        while i < len(taken) and taken[i][1] <= a:
            i += 1
        if i == len(taken) or taken[i][0] >= b:
            free.append((a, b))
    return free


def _digest(*words: str) -> int:
    return xxhash.xxh3_64_intdigest("\t".join(words).encode("utf-8", "replace")) >> 1


def _patterns(text: str, start: int, end: int) -> list[int]:
    """Digests of the words before a place, and of those on both sides."""
    before = [w.strip(_EDGE).lower() for w in text[max(0, start - 80):start].split()[-2:]]
    after = [w.strip(_EDGE).lower() for w in text[end:end + 40].split()[:1]]
    return [_digest("before", *before), _digest("around", *before[-1:], "_", *after)] if before else []


def _seen(text: str) -> dict:
    spans = plain_spans(text)
    places = [(a, b, k) for k, a, b in spans] + [(a, b, -1) for a, b in _candidates(text, spans)]
    return {"base": [{"kind": k, "start": a, "end": b} for k, a, b in spans],
            "base_sha256": hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans).encode()).hexdigest(),
            "found": [{"start": a, "end": b, "value": _digest(text[a:b].lower()), "kind": k,
                       "patterns": _patterns(text, a, b)} for a, b, k in places]}


def scanned(docs: DataFrame) -> DataFrame:
    """Seeds and candidates of every row of ``docs`` (row, doc_id, text), stored."""
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    found = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64()), ("kind", pa.int32()),
                       ("patterns", pa.list_(pa.int64()))])
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("base", pa.list_(span)),
                        ("base_sha256", pa.string()), ("found", pa.list_(found))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = [{"row": row, "doc_id": doc_id} | _seen(text or "") for row, doc_id, text in
                    zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text")))]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return stored(docs.mapInArrow(scan, f"row bigint, doc_id bigint, base array<{_SPAN}>, base_sha256 string, "
                                        f"found array<{_FOUND}>"), "personal-data")


def discovered_values(found: DataFrame, min_values: int = MIN_VALUES, min_score: float = MIN_SCORE,
                      turns: int = TURNS) -> DataFrame:
    """(value, kind) of values that are no seeds but stand in well-scored patterns.

    ``found`` has a row for each place: value, kind (-1: no seed), patterns.
    """
    shared_dir(found.sparkSession)
    edges = found.select("value", "kind", F.explode("patterns").alias("pattern")).distinct() \
        .withColumn("seed", F.col("kind") >= 0).withColumn("belief", F.when(F.col("seed"), 1.0).otherwise(0.0)).checkpoint()
    values = None
    for _ in range(turns):
        good = edges.groupBy("pattern", "kind").agg(F.sum("belief").alias("belief"), F.count("*").alias("n")) \
            .groupBy("pattern").agg(F.max(F.struct("belief", "kind")).alias("best"), F.sum("n").alias("n")) \
            .where((F.col("n") >= min_values) & (F.col("best.belief") >= min_score * F.col("n"))
                   & (F.col("best.kind") >= 0)) \
            .select("pattern", F.col("best.kind").alias("as_kind"),
                    (F.col("best.belief") / (F.col("n") + 1)).alias("score"))
        # many good patterns round a score to 1, so kinds are compared by the sum behind it
        values = edges.where("not seed").select("value", "pattern").join(good, "pattern") \
            .groupBy("value", "as_kind").agg((-F.sum(F.log(1 - F.col("score")))).alias("support")) \
            .groupBy("value").agg(F.max(F.struct("support", "as_kind")).alias("b")) \
            .select("value", F.col("b.as_kind").alias("as_kind"), (1 - F.exp(-F.col("b.support"))).alias("score")) \
            .where(F.col("score") >= min_score).checkpoint()
        edges = edges.join(values, "value", "left") \
            .select("value", "pattern", "seed", F.when(F.col("seed"), F.col("kind")).otherwise(F.coalesce("as_kind", F.lit(-1))).alias("kind"),
                    F.when(F.col("seed"), 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("belief"))
    return values.select("value", F.col("as_kind").alias("kind"))


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.xxhash64(F.col(key).cast("bigint"), F.col(text)).alias("row"),
                       F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))


def _discovered(rows: DataFrame) -> DataFrame:
    """(row, more): the spans that patterns add to each row."""
    places = rows.select("row", F.explode("found").alias("f")).select("row", "f.*")
    return places.where("kind < 0").drop("kind").join(discovered_values(places), "value") \
        .groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every row of ``docs``.

    Returns the key, ``base`` (spans in their usual form), ``base_sha256`` and
    ``spans`` (with those that patterns add), each span a kind (a place in
    KINDS), start and end in code points, sorted.  A null or empty text has no
    spans.  Repeated rows get the same spans; other columns are ignored,
    whatever their names.
    """
    rows = scanned(_keyed(docs, key, text))
    return rows.drop("found").join(_discovered(rows), "row", "left").select(
        F.col("doc_id").alias(key), "base", "base_sha256",
        F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(f"array<{_SPAN}>")))).alias("spans"))


def _masked(text: str, more: list[dict]) -> str:
    """The text with its spans replaced; of overlapping spans, the first and then the longest counts."""
    spans = plain_spans(text) + [(s["kind"], s["start"], s["end"]) for s in more]
    out, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            out += [text[last:start], f"<{KINDS[kind]}>"]
        last = max(last, end)
    return "".join(out) + text[last:]


def masked(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind, as in ``<email>``; all columns stay."""
    rows = _keyed(docs, key, text)
    more = _discovered(scanned(rows)).withColumnRenamed("row", "__row").withColumnRenamed("more", "__more")
    keyed = docs.withColumn("__row", F.xxhash64(F.col(key).cast("bigint"), F.col(text)))

    schema = keyed.select(*docs.columns).schema

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = [t if t is None else _masked(t, more or []) for t, more in
                     zip(batch[text].to_pylist(), batch["__more"].to_pylist())]
            place = batch.schema.get_field_index(text)
            yield batch.set_column(place, text, pa.array(texts, batch.schema.field(place).type)) \
                .select(schema.names)

    return keyed.join(more, "__row", "left").drop("__row").mapInArrow(mask, schema)


def span_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, separated by commas."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind[s["kind"]], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, digest of the plain spans and all spans."""
    found = personal_data(spark.read.parquet(table_path(source_dir, "documents")))
    count = [F.size(F.filter("base.kind", lambda found: found == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")
             for kind in KINDS]
    return found.select("doc_id", *count, "base_sha256", span_text(F.col("spans")).alias("spans"))
