"""Whiten embeddings: centred, uncorrelated components of variance one.

The covariance of many rows is close to singular where components are small,
and its eigenvectors lose digits there.  So the rows themselves are factored,
by repeated Cholesky QR: the sum of the rows' outer products (their Gram
matrix) is taken in one pass over the data, and its Cholesky factor turns the
rows into nearly orthogonal columns.  The first factor is shifted a little so
that it always exists; each further pass removes what error is left.  The
product R of the factors is as small as one row's outer product, and its
singular value decomposition gives the components.

Entries are put on a grid first, which makes sums exact, and equal rows count
once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.staging import Stage
from starmart.session import table_path

#: Steps of the grid in a unit, and what is added so that entries are positive.
GRID, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: Passes of orthogonalisation; three are usually enough.
MAX_PASSES = 8
_EPS = np.finfo(np.float64).eps
_LONG = float(1 << 63)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of the matrices that ``part`` makes of the rows' vectors ``x``, batch by batch.

    Each task adds up its own rows; Spark adds up the tasks, entry by entry.
    """
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                own = part(_matrix(batch["x"].slice(start, 4096), width))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    kind = "bigint" if part(np.zeros((1, width), np.int64)).dtype == np.int64 else "double"
    entries = rows.select("x").mapInArrow(local, f"at bigint, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in entries.orderBy("at").collect()])


@dataclass(frozen=True)
class Whitening:
    """Components of ``n`` distinct rows with the sums ``sums``, from the greatest variance to the least."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, width: int) -> "Whitening":
        """Learn from the vectors ``x`` of stored distinct rows."""
        n = rows.count()
        if not n:
            return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))
        sums = summed(rows, lambda x: (x - OFFSET).sum(axis=0), width) + n * OFFSET
        mean, factor = sums / n, np.eye(width)

        def gram(steps: list[np.ndarray]) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                columns = (x - mean).T
                for step in steps:  # triangular solves, one for each pass so far
                    columns = np.linalg.solve(step.T, columns)
                return columns @ columns.T
            return summed(rows, part, width).reshape(width, width)

        steps, now = [], gram([])
        while len(steps) < MAX_PASSES and np.abs(now @ now - now).max() > 1e-13 * width:
            shift = 11 * (n * width + width * (width + 1)) * _EPS if not steps else 0.0
            step = _cholesky(now, shift)
            steps.append(step)
            factor = step @ factor
            now = gram(steps)
        # columns without any variance stay 0; the last Gram matrix leaves them out
        _, sizes, components = np.linalg.svd(now @ factor)
        return cls(n, sums, sizes ** 2 / n, components)

    def kept(self, wanted: int) -> int:
        return min(wanted, len(self.variances))

    def applied(self, x: np.ndarray, wanted: int) -> np.ndarray:
        """Rows on the grid as whitened components; NaN where a component has no variance."""
        k = self.kept(wanted)
        size = np.sqrt(self.variances[:k])
        size = np.where(size > 1e-6 * np.sqrt(max(self.variances[0], _EPS)), size, np.nan)
        return (x - self.sums / max(self.n, 1)) @ self.components[:k].T / size

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """Sum of (n * x - sum) squared over the entries, exact; masked where a 64-bit number cannot hold it."""
        apart = self.n * (x - OFFSET) - (self.sums - self.n * OFFSET)
        return np.ma.array((apart ** 2).sum(axis=1), mask=(apart.astype(np.float64) ** 2).sum(axis=1) > 0.999 * _LONG)


def _cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper factor of ``gram``, its diagonal raised as far as it takes."""
    top = np.linalg.norm(gram, 2) or 1.0
    shift = max(shift, 0.0)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * top * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * _EPS)


def on_grid(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` with a usable vector, and ``x``, its entries on the grid.

    Usable vectors have the commonest length and no null, NaN or infinite entry.
    """
    entry = F.transform(F.col(vector), lambda c: c.cast("double"))
    finite = F.forall(entry, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    usable = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    common = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.where(F.size(vector) == (common["size"] if common else 0)) \
        .withColumn("x", F.transform(entry, lambda c: F.floor(c * GRID) + OFFSET))


def whitened_embeddings(rows: DataFrame, key: str = "vec_id", vector: str = "embedding",
                        wanted: int = COMPONENTS) -> DataFrame:
    """One row per usable row of ``rows`` and component, from the greatest variance to the least.

    Returns key, component (from 1), n (distinct vectors learnt from),
    deviation (exact sum of squared distances from the mean, times n squared;
    null beyond 64 bits), whitened, explained (the component's share of all
    variance) and identity_error (how far the whitened covariance is from the
    identity at most).  Entries are rounded down to 64ths.  Rows whose vector is
    null, empty, of an unusual length or not finite are left out.  Repeated
    rows are returned each, but count once.  ``whitened`` is null for
    components without variance.  Other columns are ignored, whatever their
    names.
    """
    names = {"n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double"}
    rows = on_grid(rows.select(F.col(key).alias("__key"), F.col(vector).alias("__vector")), "__vector").select("__key", "x")
    width = (rows.select(F.size("x").alias("n")).first() or {"n": 1})["n"]
    with Stage(rows.sparkSession, "distinct-vectors") as stage:
        distinct = stage.put("vectors", rows.select("x").distinct())
        model = Whitening.fit(distinct, width)

        def product(x: np.ndarray) -> np.ndarray:
            own = np.nan_to_num(model.applied(x, wanted))
            return own.T @ own

        covariance = summed(distinct, product, width) / model.n if model.n else np.zeros(0)
    k = model.kept(wanted)
    flat = np.isnan(model.applied(np.zeros((1, width)), wanted)[0])
    error = float(np.abs(covariance.reshape(k, k) - np.diag(~flat)).max()) if model.n else 0.0
    explained = model.variances[:k] / (model.variances.sum() or 1.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"], width)
            values, far = model.applied(x, wanted).ravel(), model.deviations(x)
            again = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch["__key"].take(pa.array(again)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(again), model.n)), pa.array(far.data[again], mask=np.ma.getmaskarray(far)[again]),
                pa.array(values, mask=np.isnan(values)), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(again), error))], ["__key", "component", *names])

    kind = rows.schema["__key"].dataType.simpleString()
    return rows.mapInArrow(project, f"__key {kind}, component int, " + ", ".join(f"{c} {t}" for c, t in names.items())) \
        .withColumnRenamed("__key", key)


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whitened components of every embedding."""
    return whitened_embeddings(spark.read.parquet(table_path(source_dir, "embeddings")))
