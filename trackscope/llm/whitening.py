"""Whitening of embedding vectors by an exact covariance.

Vectors are put on an integer grid first, so that sums over any number of
rows are exact. The covariance comes from squares alone (polarisation): the
variance of a sum of two dimensions, less the variance of each, is twice
their covariance. Every task adds up the squares of its centred rows, one for
each dimension and each pair, and only these totals reach the driver: they
depend on the number of dimensions, not of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.session import ship_package

SCALE, OFFSET = 64, 1_000_000
MOST_COMPONENTS = 32
ROWS = 2048
_SAFE = 1 << 24  # squares of sums of two such values, over ROWS rows, fit a long

OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


class Whitening(NamedTuple):
    """Vectors are moved by ``centre`` and ``rest / n`` and projected on the columns of ``axes``."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) - self.rest / self.n) @ self.axes

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The sum of (n * x - S) squared over all dimensions; None where it exceeds a long."""
        y = (x - self.centre).astype(object if np.abs(x - self.centre).max(initial=0) >= _SAFE or self.n >= 1 << 32 else np.int64)
        squares, mixed, fixed = (y * y).sum(axis=1), y @ self.rest.astype(y.dtype), sum(int(t) ** 2 for t in self.rest)
        exact = (self.n**2 * int(a) - 2 * self.n * int(b) + fixed for a, b in zip(squares, mixed, strict=True))
        return [v if v < 1 << 63 else None for v in exact]


def _grids(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors on the grid, a bounded number of rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            values = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            yield part.column(0), np.floor(SCALE * values).astype(np.int64) + OFFSET


def _totals(rows: DataFrame, dims: int, of_rows: Callable[[np.ndarray], np.ndarray], size: int) -> list[int]:
    """Exact totals over all rows of the ``size`` integers that a block of rows gives."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object)
        for _, x in _grids(batches, dims):
            total += of_rows(x).astype(object)
        values = pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), values], ["place", "total"])

    parts = rows.mapInArrow(add_up, "place int, total decimal(38,0)")
    return [int(r.total) for r in parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sums of each centred dimension, then the squares of every dimension, then those of every sum of two."""

    def of_rows(x: np.ndarray) -> np.ndarray:
        y = x - centre
        y = y.astype(object) if np.abs(y).max(initial=0) >= _SAFE else y
        pairs = [((y[:, i : i + 1] + y[:, i + 1 :]) ** 2).sum(axis=0) for i in range(y.shape[1] - 1)]
        return np.concatenate([y.sum(axis=0), (y**2).sum(axis=0), *pairs])

    return of_rows


def fit(rows: DataFrame, n: int, dims: int, most: int = MOST_COMPONENTS) -> Whitening:
    """The whitening of ``n`` rows (id, vector) with ``dims`` entries each."""
    sums = _totals(rows, dims, lambda x: (x.astype(object) if np.abs(x).max(initial=0) >= 1 << 50 else x).sum(axis=0), dims)
    centre = np.array([s // n for s in sums], np.int64)
    totals = _totals(rows, dims, _squares(centre), 2 * dims + dims * (dims - 1) // 2)
    rest, own, pairs = totals[:dims], totals[dims : 2 * dims], iter(totals[2 * dims :])
    spread = [n * q - t * t for q, t in zip(own, rest, strict=True)]  # variances times n squared
    covariance = np.diag([v / n**2 for v in spread])
    for i in range(dims):
        for j in range(i + 1, dims):
            both = n * next(pairs) - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - spread[i] - spread[j]) / (2 * n**2)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    real = values > max(values[0], 0) * dims * np.finfo(float).eps * 4
    return Whitening(n, centre, np.array(rest), vectors[:, real] / np.sqrt(values[real]), values[real] / max(np.trace(covariance), 1e-300))


def _identity_error(rows: DataFrame, dims: int, white: Whitening) -> float:
    """The largest entry of the whitened rows' covariance minus the identity, measured on all rows."""
    k = white.axes.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for _, x in _grids(batches, dims):
            w = white.project(x)
            total += np.vstack([w.sum(axis=0), w.T @ w])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

    parts = rows.mapInArrow(products, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.array([r.total for r in parts.orderBy("place").collect()]).reshape(k + 1, k) / white.n
    return float(np.abs(total[1:] - np.outer(total[0], total[0]) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = MOST_COMPONENTS) -> DataFrame:
    """Each vector's coordinates on the ``most`` widest principal axes, scaled to variance one: a row per vector and axis.

    ``deviation`` is the vector's exact squared distance from the mean, times
    n squared; it is null where it exceeds a long. Vectors that are null,
    empty or hold null or non-finite entries take no part, nor do those of
    another length than most vectors have (the longer one in a tie). Repeated
    rows count as often as they come, and ids may be null. Axes without
    spread are left out, so equal vectors give no rows. A table without
    vectors gives none either.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.forall("vector", lambda c: F.coalesce(F.abs(c) < (1 << 55), F.lit(False))) & (F.size("vector") > 0))
    usual = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if usual is None:
        return spark.createDataFrame([], OUTPUT)
    n, dims = usual["count"], usual["dims"]
    rows = rows.where(F.size("vector") == dims)
    white = fit(rows, n, dims, most)
    k = white.axes.shape[1]

    def spread_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _grids(batches, dims):
            rows_of = np.repeat(np.arange(len(x)), k)
            columns = [
                ids.take(pa.array(rows_of)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(white.deviations(x), pa.int64()).take(pa.array(rows_of)), pa.array(white.project(x).ravel()),
                pa.array(np.tile(white.explained, len(x))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened", "explained"])

    out = rows.mapInArrow(spread_out, "vec_id long, component int, deviation long, whitened double, explained double")
    out = out.withColumns({"n": F.lit(n).cast("long"), "identity_error": F.lit(_identity_error(rows, dims, white))})
    return out.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
