"""Whitening of embeddings: uncorrelated components of unit variance, from exact sums.

Entries become whole numbers, so means and covariances can be exact. The products of all pairs of
dimensions are counted, not multiplied: the k-th bits of a dimension's entries form a bit plane, 64 rows to
a word, and the ones in the AND of two planes, weighted by their bits' values, add up to the sum of products.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palletwise.llm import storage

SCALE = 64
COMPONENTS = 32
#: Rows whose bits are packed together.
BLOCK = 1 << 14
#: Larger entries have no exact whole number in 64 bits and count as not finite.
LARGEST = float(2**62)
#: Sums of products travel as two decimals, multiples of this number and the rest, so that neither overflows.
_SPLIT = 10**19


def plane_products(entries: np.ndarray) -> np.ndarray:
    """The sums over rows of the products of all pairs of columns of an integer matrix, as exact Python integers."""
    width = entries.shape[1]
    largest = int(np.maximum(entries, ~entries).max(initial=0))
    planes = largest.bit_length() + 1  # two's complement: the last plane holds the signs and weighs less than nothing
    weights = np.array([1 << k for k in range(planes - 1)] + [-(1 << planes - 1)], object)
    bits = np.zeros((width, planes, -(-len(entries) // 64) * 64), bool)
    for k in range(planes):
        bits[:, k, :len(entries)] = (entries >> k & 1).T
    packed = np.packbits(bits, axis=2).view(np.uint64)
    total = np.zeros((width, width), object)
    for a in range(width):
        for k in range(planes):
            ones = np.bitwise_count(packed[a, k] & packed[a:]).sum(axis=2, dtype=np.int64)
            total[a, a:] += weights[k] * (ones.astype(object) @ weights)
    return total + np.triu(total, 1).T


class Fit(NamedTuple):
    """What whitening needs: row count, sums of entries, projections (a column each), explained shares and the error."""

    n: int
    sums: list[int]
    projections: np.ndarray
    explained: list[float]
    error: float


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fitted(entries: DataFrame, width: int, components: int = COMPONENTS) -> Fit:
    """Fit on the column ``x`` of whole rows; each task sends one number for each pair of dimensions."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)  # a last dimension of ones gives the sums and the count
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            for at in range(0, len(rows), BLOCK):
                part = rows[at:at + BLOCK]
                total += plane_products(np.column_stack([part, np.ones(len(part), np.int64)]))
        a, b = np.triu_indices(width + 1)
        high, low = zip(*(divmod(int(v), _SPLIT) for v in total[a, b]))
        exact = lambda values: pa.array([Decimal(v) for v in values], pa.decimal128(38, 0))
        yield pa.record_batch([pa.array(a), pa.array(b), exact(high), exact(low)], names=["a", "b", "high", "low"])

    sums = (entries.select("x").mapInArrow(summed, "a long, b long, high decimal(38,0), low decimal(38,0)")
            .groupBy("a", "b").agg(F.sum("high").alias("high"), F.sum("low").alias("low")))
    products = np.zeros((width + 1, width + 1), object)
    for row in sums.collect():  # (width + 1) * (width + 2) / 2 rows
        products[row.a, row.b] = products[row.b, row.a] = int(row.high) * _SPLIT + int(row.low)
    n, first = int(products[width, width]), products[width, :width]
    if not n:
        return Fit(0, [0] * width, np.zeros((width, 0)), [], 0.0)
    centred = n * products[:width, :width] - np.outer(first, first)  # exact: n * n times the covariance
    covariance = (centred / (n * n)).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > values.max() * width * np.finfo(float).eps]
    projections = vectors[:, order] / np.sqrt(values[order])
    error = np.abs(projections.T @ covariance @ projections - np.eye(len(order))).max(initial=0.0)
    return Fit(n, [int(s) for s in first], projections, (values[order] / np.trace(covariance)).tolist(), float(error))


def _whole(entry: Column) -> Column:
    return F.floor(entry.cast("double") * SCALE)


def whitened(vectors: DataFrame, components: int = COMPONENTS, identifier: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Project every vector on the strongest components and scale each to unit variance.

    Rows are dropped if their vector is null or empty, holds null, infinite, NaN or larger entries than ``LARGEST``, or has another
    length than most. Every other row counts, repeated ones each time. Returns a row per vector and component:
    ``vec_id``, ``component`` (from 1, strongest first), ``n``, ``deviation`` (n squared times the squared distance of the whole
    numbers from their mean, as exact digits), ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error`` (how far the covariance of the
    result is from the identity). Directions without variance have no component, so equal vectors give no rows.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) * SCALE < LARGEST, F.lit(False)))
    rows = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(usable)
    kept = storage.stored(rows.select(F.col(identifier).alias("vec_id"), F.transform(vector, _whole).alias("x")), "whole-vectors")
    usual = kept.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = usual.width if usual else 1
    kept = kept.where(F.size("x") == width)
    fit = fitted(kept, width, components)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = fit.n, np.array(fit.sums, object)
        means = np.array([s / max(n, 1) for s in fit.sums])
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                rows = _matrix(part.column(1), width)
                away = ((n * rows.astype(object) - sums) ** 2).sum(axis=1)
                values = (rows - means) @ fit.projections
                lengths = np.arange(len(rows) + 1) * values.shape[1]
                yield pa.record_batch([part.column(0), pa.array([str(v) for v in away]),
                                       pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(values.ravel()))],
                                      names=["vec_id", "deviation", "values"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    found = kept.mapInArrow(projected, f"vec_id {kind}, deviation string, values array<double>")
    shares = F.array(*[F.lit(share) for share in fit.explained]) if fit.explained else F.array().cast("array<double>")
    return (found.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(fit.error).alias("identity_error")))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of all ``embeddings``; a deviation beyond 64 bits is null."""
    found = whitened(storage.read(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
