"""Whitened principal components of embeddings, from an exact covariance.

Vectors become whole numbers, so Spark adds up their products without rounding, in any order. What reaches the driver is one matrix with a row
and a column per dimension; the eigenvalues come from its exact characteristic polynomial, which tasks compute modulo one prime each.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.exact_spectrum import components, enough_primes, join_residues, largest_roots, polynomial_modulo
from touchline.session import checkpoint_dir

#: Numbers are split into digits of this many bits, so that ``BLOCK_ROWS`` products of two digits add up exactly as doubles.
DIGIT_BITS, BLOCK_ROWS = 20, 8192
#: Scaled entries beyond this don't fit the arithmetic.
LARGEST = 1 << 54

WHITENED_SCHEMA = "vec_id long, component int, deviation decimal(38,0), whitened double"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as Python integers."""
    digits, rest = [], x
    while rest.any():
        digit = ((rest + (1 << DIGIT_BITS - 1)) & ((1 << DIGIT_BITS) - 1)) - (1 << DIGIT_BITS - 1)
        digits.append(digit.astype(np.float64))
        rest = (rest - digit) >> DIGIT_BITS
    total = np.zeros((x.shape[1], x.shape[1]), dtype=object)
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            total += (a.T @ b).astype(np.int64).astype(object) << (DIGIT_BITS * (i + j))
    return total


def _scatter(fit: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sum, and the sum of their products."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), dtype=object)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                x = _matrix(batch["x"].slice(at, BLOCK_ROWS))
                total += exact_products(np.column_stack([np.ones(len(x), dtype=np.int64), x]))
        # Decimals hold 38 digits, so each sum travels in two parts.
        yield pa.record_batch({"cell": pa.array(np.arange(total.size), pa.int32()),
                               "high": pa.array([Decimal(int(v) >> 60) for v in total.flat], pa.decimal128(38, 0)),
                               "low": pa.array([Decimal(int(v) & ((1 << 60) - 1)) for v in total.flat], pa.decimal128(38, 0))})

    sums = fit.select("x").mapInArrow(partial, "cell int, high decimal(38,0), low decimal(38,0)").groupBy("cell").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    total = np.zeros((size + 1) ** 2, dtype=object)
    for row in sums.collect():  # one row per pair of dimensions
        total[row.cell] = (int(row.high) << 60) + int(row.low)
    total = total.reshape(size + 1, size + 1)
    return int(total[0, 0]), total[0, 1:], total[1:, 1:]


def _coefficients(fit: DataFrame, matrix: np.ndarray) -> list[int]:
    """The characteristic polynomial; each task takes some of the primes."""
    primes = enough_primes(int(np.trace(matrix)), len(matrix))

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["prime"].to_pylist()
            yield pa.record_batch({"prime": pa.array(own, pa.int64()), "sums": pa.array([polynomial_modulo(matrix, p) for p in own], pa.list_(pa.int64()))})

    spark = fit.sparkSession
    dealt = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    return join_residues({r.prime: list(r.sums) for r in dealt.mapInArrow(residues, "prime long, sums array<long>").collect()})


def whiten(vectors: DataFrame, count: int = 4, scale: int = 256) -> DataFrame:
    """The first ``count`` principal components of each vector, scaled to variance 1.

    Takes ``vec_id`` and ``embedding``. Entries are multiplied by ``scale`` and rounded down. Mean and covariance are those of the different vectors that
    result, each taken once. Returns a row per vector and component: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (different vectors), ``deviation``
    (squared distance to the mean, times the square of ``n``; exact), ``whitened``, ``explained`` (the component's share of the whole variance) and ``identity_error``
    (the largest difference between the covariance of ``whitened`` and the identity matrix).

    NULL and empty vectors, and those with an entry that is NULL, not finite or too large for a whole number, are left out, and so are vectors of another length than most
    (of equally common lengths, the largest counts). Directions without variance give no component, so equal vectors alone, a single one or an
    empty table return no rows. Rows that repeat are returned as often.
    """
    spark = vectors.sparkSession
    entry = F.transform("embedding", lambda c: c.cast("double") * scale)
    usable = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float(LARGEST))) & (F.size("embedding") > 0)
    whole = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(entry, lambda c: F.floor(c)).alias("x"))
    path = f"{checkpoint_dir(spark)}/whitening-{uuid.uuid4().hex}"
    whole.select("x").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    empty = spark.createDataFrame([], f"{WHITENED_SCHEMA}, n long, explained double, identity_error double") \
        .select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
    length = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return empty
    size = length["size"]
    fit, whole = fit.where(F.size("x") == size), whole.where(F.size("x") == size)
    n, sums, products = _scatter(fit, size)
    scatter = n * products - np.outer(sums, sums)  # n * n times the covariance
    trace = int(np.trace(scatter))
    if not trace:
        return empty
    roots = largest_roots(_coefficients(fit, scatter), count)
    variances = [number / (n * n << bits) for number, bits in roots]
    mean = np.array([int(s) / n for s in sums])
    axes = components(scatter, roots).T / np.sqrt(variances)
    kept = len(roots)

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept, kept))
        for batch in batches:
            own = (_matrix(batch["x"]) - mean) @ axes
            total += own.T @ own / n
        yield pa.record_batch({"cell": pa.array(np.arange(total.size), pa.int32()), "value": pa.array(total.ravel())})

    found = fit.select("x").mapInArrow(covariance, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    error = max(abs(r.value - (r.cell // kept == r.cell % kept)) for r in found)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                x = _matrix(part["x"])
                deviation = ((n * x.astype(object) - sums) ** 2).sum(axis=1)
                yield pa.record_batch({
                    "vec_id": part["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), kept))),
                    "component": pa.array(np.tile(np.arange(1, kept + 1), len(x)), pa.int32()),
                    "deviation": pa.array([Decimal(int(d)) for d in np.repeat(deviation, kept)], pa.decimal128(38, 0)),
                    "whitened": pa.array(((x - mean) @ axes).ravel())})

    shares = F.array(*(F.lit((number << 64) // (trace << bits) / 2**64) for number, bits in roots))
    return whole.mapInArrow(project, WHITENED_SCHEMA).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("component")).alias("explained"), F.lit(float(error)).alias("identity_error"))
