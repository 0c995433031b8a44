"""Whiten embedding vectors with exact statistics.

Entries become whole numbers. The sums of products of every two dimensions are then counted, not
multiplied: each dimension is cut into its binary digits, and each digit's column over the rows is
packed into machine words. Two columns share as many ones as their words have in common, and these
counts, weighted by the digits' places, add up to the sum of products. So the covariance matrix is
centred in whole numbers, without rounding, before its eigenvectors are taken. Only sums over the
dimensions, never rows, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries are multiplied by this and rounded down.
STEPS = 64
#: Rows whose digits are packed at a time.
PACKED_ROWS = 8192
#: Eigenvalues below this share of the largest are taken for zero.
LEAST_SHARE = 1e-12

LOW_BITS = 32


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def whole(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * entries).astype(np.int64).reshape(-1, dimensions)


def sums_of_products(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of each column and of the products of every two columns, as Python's whole numbers."""
    least = rows.min(axis=0)
    shifted = rows - least
    digits = [max(1, int(top).bit_length()) for top in shifted.max(axis=0)]
    padded = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), np.int64)
    padded[: len(rows)] = shifted
    planes = np.concatenate([np.packbits((padded.T[i] >> np.arange(n)[:, None] & 1).astype(np.uint8), axis=1) for i, n in enumerate(digits)]).view(np.uint64)
    shared = np.empty((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        shared[i, i:] = shared[i:, i] = np.bitwise_count(planes[i:] & plane).sum(axis=1)
    # Within 62 bits the weighted counts fit machine numbers.
    kind = np.int64 if 2 * max(digits) + len(rows).bit_length() <= 62 else object
    places = np.concatenate([[1 << digit for digit in range(n)] for n in digits]).astype(kind)
    starts = np.cumsum([0, *digits[:-1]])
    products = np.add.reduceat(np.add.reduceat(shared.astype(kind) * places * places[:, None], starts, axis=0), starts, axis=1).astype(object)
    sums = np.add.reduceat(np.diagonal(shared).astype(kind) * places, starts).astype(object)
    least = least.astype(object)
    cross = np.multiply.outer(least, sums)
    return sums + len(rows) * least, products + cross + cross.T + len(rows) * np.multiply.outer(least, least)


def exact_sums(vectors: DataFrame, dimensions: int) -> tuple[list[int], list[list[int]]]:
    """The sums of each dimension and of the products of every two, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions), object)
        for batch in batches:
            rows = whole(batch.column(0), dimensions)
            for start in range(0, len(rows), PACKED_ROWS):
                sums, products = sums_of_products(rows[start : start + PACKED_ROWS])
                total[0] += sums
                total[1:] += products
        for number, row in enumerate(total):
            # Two numbers each, so that sums over many tasks stay exact.
            high, low = [int(x) >> LOW_BITS for x in row], [int(x) & (1 << LOW_BITS) - 1 for x in row]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * dimensions, pa.int32()), pa.array(range(dimensions), pa.int32()), pa.array(high, pa.int64()), pa.array(low, pa.int64())],
                names=["number", "dimension", "high", "low"],
            )

    parts = vectors.mapInArrow(run, "number int, dimension int, high long, low long")
    total = [[0] * dimensions for _ in range(dimensions + 1)]
    for number, dimension, high, low in parts.groupBy("number", "dimension").agg(F.sum("high"), F.sum("low")).collect():
        total[number][dimension] = (high << LOW_BITS) + low
    return total[0], total[1:]


def principal_axes(n: int, sums: list[int], products: list[list[int]]) -> tuple[np.ndarray, np.ndarray, float]:
    """Falling eigenvalues and unit eigenvectors (as columns) of the covariance matrix, and its trace."""
    centred = [[n * products[i][j] - sums[i] * sums[j] for j in range(len(sums))] for i in range(len(sums))]
    covariance = np.array([[x / (n * n) for x in row] for row in centred])
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    kept = values > LEAST_SHARE * max(values[0], 0)
    # The largest entry of an axis is positive, so that reruns agree.
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), range(len(values))])
    return values[kept], (axes * signs)[:, kept], sum(centred[i][i] for i in range(len(sums))) / (n * n)


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's place along the main axes of all vectors, with unit variance on every axis.

    Returns per vector and component: ``vec_id``, ``component`` (from 1), ``n`` (vectors counted),
    ``deviation`` (the squared distance from the mean in whole numbers, times the square of ``n``),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error`` (how
    far the covariance of the results is from the identity matrix).

    Vectors that are null or empty, or hold null or a number that isn't finite, are left out. So are
    components without variance; equal vectors alone give an empty result, as does an empty table.
    Repeated rows count each and have the same results. Other columns are ignored. Vectors of
    different sizes are an error.
    """
    good = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    n, shortest, longest = good.agg(F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    schema = "vec_id {}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    schema = schema.format(good.schema["vec_id"].dataType.simpleString())
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    if shortest != longest:
        raise ValueError(f"vectors have from {shortest} to {longest} entries")
    sums, products = exact_sums(good.select("vector"), longest)
    values, axes, trace = principal_axes(n, sums, products)
    values, axes = values[:components], axes[:, :components]
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    mean, scale = np.array([s / n for s in sums]), np.sqrt(values)

    def places(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        rows = whole(column, longest)
        return rows, (rows - mean) @ axes / scale

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(values), len(values)))
        for batch in batches:
            _, found = places(batch.column(0))
            total += found.T @ found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])

    cells = good.select("vector").mapInArrow(spread, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect()
    identity_error = max(abs(total / n - (cell % (len(values) + 1) == 0)) for cell, total in cells)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = places(batch.column(1))
            reach = n * int(np.abs(rows).max(initial=0)) + max(map(abs, sums))
            kind = np.int64 if longest * reach**2 < 1 << 63 else object
            deviation = ((n * rows.astype(kind) - np.array(sums, kind)) ** 2).sum(axis=1)
            offsets = np.arange(0, found.size + 1, found.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([Decimal(int(x)) for x in deviation], pa.decimal128(38, 0)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.ravel()))],
                names=["vec_id", "deviation", "places"],
            )

    kind = good.schema["vec_id"].dataType.simpleString()
    whitened = good.mapInArrow(run, f"vec_id {kind}, deviation decimal(38,0), places array<double>")
    shares = F.array(*[F.lit(float(value / trace)) for value in values])
    return whitened.select("vec_id", "deviation", F.posexplode("places").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(float(identity_error)).alias("identity_error"),
    )
