"""Whitening of embeddings: uncorrelated components of variance one.

Vectors are put on a grid of 1/256. The distinct grid vectors are the fit list,
so copies, however many, weigh once. Spark sums its covariance, centred before
multiplying. The eigenvectors are first found in single precision. Iterations of
matrix multiplications (Ogita and Aishima, 2018) then correct them in extended
precision; eigenvalues too close to be told apart form clusters, each solved anew
within the space that its eigenvectors span.

Vectors that are null or hold null, NaN or infinite entries are dropped. Shorter
vectors count as padded with zeros. Grid values beyond a long are held at its limits.
Repeated rows each get their results. A component without variance has none to
divide by: it and what is computed from it are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.llm.tables import read_table
from corpusmill.session import stored

STEPS = 256
#: Variances below this share of the whole are rounding errors.
NO_VARIANCE = 1e-13
#: Eigenvalues nearer than this share of the largest are one cluster.
CLOSE = 1e-9
MAX_ROUNDS = 30


def _rotated(basis: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """The eigenvectors of ``matrix`` within the space that the columns of ``basis`` span."""
    q = np.linalg.qr(basis.astype(float))[0].astype(np.longdouble)
    inner = q.T @ matrix @ q
    inner -= np.eye(len(inner)) * (np.trace(inner) / len(inner))  # what is left are the small differences
    inner /= np.abs(inner).max() or 1
    return q @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1].astype(np.longdouble)


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric
    matrix, each with its largest entry above 0."""
    size = len(matrix)
    scale = float(np.abs(matrix).max(initial=0)) or 1.0
    a, identity = matrix.astype(np.longdouble) / scale, np.eye(size, dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    last = np.inf
    for _ in range(MAX_ROUNDS if size else 0):
        lack, image = identity - x.T @ x, x.T @ a @ x
        image = (image + image.T) / 2  # else rounding errors, divided by small gaps, skew the axes
        values = np.diag(image) / (1 - np.diag(lack))
        order = np.argsort(-values)
        x, values, lack, image = x[:, order], values[order], lack[np.ix_(order, order)], image[np.ix_(order, order)]
        unsure = max(CLOSE, 2 * (np.linalg.norm((image - np.diag(values)).astype(float), 2) + np.linalg.norm(lack.astype(float), 2)))
        cuts = [0, *(np.flatnonzero(values[:-1] - values[1:] > unsure) + 1).tolist(), size]
        cluster = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        same = cluster[:, None] == cluster
        gaps = np.where(same, 1, values - values[:, None])
        change = np.where(same, lack / 2, (image + values * lack) / gaps)
        x = x + x @ change
        for i, j in zip(cuts, cuts[1:]):
            if j - i > 1:
                x[:, i:j] = _rotated(x[:, i:j], a)
        largest = float(np.abs(change).max())
        if largest < 1e-15 or largest < 1e-9 and largest >= last / 2:  # the next error is the square of this change
            break
        last = largest
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x) if size else np.zeros(0)
    order = np.argsort(-values, kind="stable")
    x = (x / np.sqrt((x * x).sum(0)))[:, order].astype(float)
    tops = x[np.abs(x).argmax(0), np.arange(size)] if size else np.ones(0)
    return (values[order] * scale).astype(float), x * np.where(tops < 0, -1.0, 1.0)


def on_grid(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` whose entries are all finite, with ``column`` rounded down to steps of the grid, as ``grid``."""
    entry = lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))  # NaN is above infinity
    kept = vectors.where(F.col(column).isNotNull() & F.forall(column, entry))
    return kept.select("*", F.transform(column, lambda c: F.floor(c.cast("double") * STEPS)).alias("grid"))


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """The lists as rows of a matrix with ``size`` columns."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return flat.reshape(len(column), size)
    return _padded(flat, lengths, size)


def _padded(flat: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros((len(lengths), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = flat
    return out


def _exact(x: np.ndarray, factor: int) -> np.ndarray:
    """``x`` as integers that can be multiplied by ``factor``: 64-bit ones if they suffice."""
    return x if float(np.abs(x.astype(float)).max(initial=0)) * factor < 2**62 else x.astype(object)


@dataclass(frozen=True)
class Fit:
    """The number of distinct grid vectors, the sum of each dimension, and the
    leading components: columns that map a centred vector to variance one (NaN
    where there is no variance), with their shares of the whole variance."""

    n: int
    sums: list[int]
    maps: np.ndarray
    shares: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def _sums(distinct: DataFrame, size: int) -> list[int]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, object)
        for batch in batches:
            totals += _exact(_matrix(batch.column(0), size), max(len(batch), 1)).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))], names=["i", "total"])

    rows = distinct.mapInArrow(add, "i int, total decimal(38,0)").groupBy("i").agg(F.sum("total").alias("total")).collect()
    return [int(r["total"]) for r in sorted(rows)]


def covariance(distinct: DataFrame, fit: Fit) -> np.ndarray:
    """The covariance of the vectors, centred and then mapped by ``fit``. A task
    sends one number for each pair of dimensions."""
    mean, maps = fit.mean, fit.maps
    rows, columns = np.triu_indices(maps.shape[1])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((maps.shape[1],) * 2)
        for batch in batches:
            y = (_matrix(batch.column(0), len(mean)) - mean) @ maps
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(columns, pa.int32()), pa.array(total[rows, columns])], names=["i", "j", "total"])

    out = np.zeros((maps.shape[1],) * 2)
    for i, j, total in distinct.mapInArrow(multiply, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total")).collect():
        out[i, j] = out[j, i] = total / fit.n
    return out


def fit_components(distinct: DataFrame, components: int) -> Fit:
    """The first components of a table of distinct grid vectors (column ``grid``)."""
    n, size = distinct.agg(F.count(F.lit(1)), F.max(F.size("grid"))).first()
    size = size or 0
    sums = _sums(distinct, size) if size else []
    fit = Fit(n, sums, np.eye(size), np.zeros(0))
    values, vectors = eigenpairs(covariance(distinct, fit) if size else np.zeros((0, 0)))
    whole = values.sum()
    top = values[:components]
    varied = top > NO_VARIANCE * whole
    maps = vectors[:, :components] / np.sqrt(np.where(varied, top, np.nan))
    return Fit(n, sums, maps, np.where(varied, top / (whole or 1), np.nan))


def deviations(x: np.ndarray, fit: Fit) -> list[int | None]:
    """For each row the sum of ``(n * x - sum)^2`` over dimensions, exactly; null if beyond a long."""
    reach = fit.n * np.abs(x.astype(float)).max(initial=0) + max(map(abs, fit.sums), default=0)
    if reach**2 * max(x.shape[1], 1) < 2**62:
        centred = fit.n * x - np.array(fit.sums, np.int64)
        return (centred * centred).sum(1).tolist()
    wide = fit.n * x.astype(object) - np.array(fit.sums, object)
    return [int(v) if v < 2**63 else None for v in (wide * wide).sum(1)]


def whiten(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", components: int = 4) -> DataFrame:
    """For each usable vector and component, numbered from 1 by falling variance:
    the vector's place on the component (``whitened``), the component's share of
    the variance (``explained``), how far the vector lies from the mean
    (``deviation``, the squared distance times ``n`` squared) and the largest
    error of the whitened vectors' covariance (``identity_error``)."""
    gridded = on_grid(vectors.select(key, column), column).select(key, "grid")
    distinct = stored(gridded.select("grid").distinct(), "distinct-vectors")
    fit = fit_components(distinct, components)
    used = np.flatnonzero(~np.isnan(fit.shares))
    measured = covariance(distinct, Fit(fit.n, fit.sums, fit.maps[:, used], fit.shares)) if used.size else np.zeros((0, 0))
    error = float(np.abs(measured - np.eye(len(used))).max()) if used.size else None
    width = len(fit.shares)
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), len(fit.sums))
            places, rows = (x - fit.mean) @ fit.maps, np.repeat(np.arange(len(x)), width)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, width + 1), len(x)), pa.int32()), pa.array(np.full(len(rows), fit.n)),
                pa.array(deviations(x, fit), pa.int64()).take(pa.array(rows)), pa.array(places.ravel(), from_pandas=True),
                pa.array(np.tile(fit.shares, len(x)), from_pandas=True), pa.array([error] * len(rows), pa.float64())], names=names)

    added = T.StructType.fromDDL("component int, n long, deviation long, whitened double, explained double, identity_error double")
    return gridded.mapInArrow(project, T.StructType([vectors.schema[key], *added.fields]))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four components that explain most of the variance."""
    return whiten(read_table(spark, data_dir, "embeddings"))
