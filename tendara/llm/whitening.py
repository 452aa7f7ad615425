"""Whitening of embeddings: uncorrelated components of equal spread, from an exact covariance.

Vectors become whole numbers first (SCALE steps a unit). Each dimension is shifted to start at
zero, and the bits of its entries, one plane for each binary digit, are packed across rows into
64-bit words. The sum of products of two dimensions is then the number of rows in which two planes
both have a one, weighted by the planes' digits: an AND and a population count for 64 rows at
once, exact at any number of rows. The sums are centred as whole numbers before the eigenvectors
are computed. Only tables of one row for each pair of dimensions reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendara.llm import vectors

SCALE = 64
COMPONENTS = 32
# Rows whose bit planes are compared at a time.
BLOCK_ROWS = 1 << 13
# Components with less than this share of the total variance are rounding noise.
LEAST_SHARE = 1e-13


class Whitening(NamedTuple):
    """A fitted model: rows n, each dimension's shift and sum above it, unit components as rows, their variances, and the total variance."""

    n: int
    shift: np.ndarray
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def _planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Row b * d + j holds bit b of dimension j of all rows, 64 to a word."""
    rows = -(-len(values) // 64) * 64
    padded = np.zeros((rows, values.shape[1]), np.int64)
    padded[: len(values)] = values
    return np.concatenate([np.ascontiguousarray(np.packbits(((padded >> b) & 1).astype(np.uint8), axis=0).T).view(np.uint64) for b in range(bits)])


def _both(planes: np.ndarray) -> np.ndarray:
    """In how many rows each two planes both have a one (the upper triangle)."""
    counts = np.zeros((len(planes), len(planes)), np.int64)
    for i in range(len(planes)):
        counts[i, i:] = np.bitwise_count(planes[i:] & planes[i]).sum(axis=1, dtype=np.int64)
    return counts


def cross_products(rows: DataFrame, shift: np.ndarray, bits: int) -> DataFrame:
    """a, b and the exact sum over all rows of ``steps[a] * steps[b]``, steps counted from ``shift``, for a <= b."""
    d = len(shift)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((bits * d, bits * d), np.int64)
        for batch in batches:
            values = vectors.matrix(batch.column(0))
            for at in range(0, len(values), BLOCK_ROWS):
                counts += _both(_planes(values[at : at + BLOCK_ROWS] - shift, bits))
        counts = (counts + np.triu(counts, 1).T).reshape(bits, d, bits, d)
        total = np.zeros((d, d), object)
        for p in range(bits):
            for q in range(bits):
                total += counts[p, :, q, :].astype(object) << (p + q)
        a, b = np.triu_indices(d)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array([Decimal(x) for x in total[a, b]], pa.decimal128(38, 0))], ["a", "b", "product"])

    return rows.select("steps").mapInArrow(scatter, "a int, b int, product decimal(38,0)").groupBy("a", "b").agg(F.sum("product").alias("product"))


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The model of ``rows`` (steps); None without rows."""
    entries = rows.select(F.posexplode("steps").alias("at", "x")).groupBy("at").agg(
        F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high"), F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"))
    ranges = entries.orderBy("at").collect()
    if not ranges:
        return None
    n, shift = ranges[0]["n"], np.array([r["low"] for r in ranges], np.int64)
    sums = [int(r["sum"]) - n * r["low"] for r in ranges]
    bits = max(1, max(r["high"] - r["low"] for r in ranges).bit_length())
    covariance = np.zeros((len(shift),) * 2)
    for a, b, product in cross_products(rows, shift, bits).collect():
        # Centred as whole numbers; the division of whole numbers rounds once.
        covariance[a, b] = covariance[b, a] = (n * int(product) - sums[a] * sums[b]) / (n * n)
    variances, columns = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    total = float(np.trace(covariance))
    order = order[variances[order] > LEAST_SHARE * total]
    return Whitening(n, shift, sums, columns[:, order].T, variances[order], total)


def apply(rows: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation and whitened of each row (vec_id, steps).

    ``whitened`` has one entry for each component. ``deviation`` is the exact sum over dimensions of
    (n * steps - sum over all rows) squared, null where that doesn't fit 64 bits.
    """
    basis = model.components / np.sqrt(model.variances)[:, None] / model.n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = vectors.matrix(batch.column(1)) - model.shift if len(batch) else np.zeros((0, len(model.shift)), np.int64)
            farthest = model.n * (int(steps.max(initial=0)) + 1)
            if len(model.shift) * farthest * farthest >= 1 << 63:
                steps = steps.astype(object)
            apart = steps * model.n - np.array(model.sums, steps.dtype)
            deviation = [int(x) if x < 1 << 63 else None for x in (apart * apart).sum(axis=1)]
            whitened = apart.astype(float) @ basis.T
            offsets = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(offsets, whitened.ravel())], ["vec_id", "deviation", "whitened"])

    return rows.select(F.col("vec_id").cast("long"), "steps").mapInArrow(project, "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity matrix; 0 without rows."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                y = vectors.matrix(batch.column(0), np.float64)
                mean = y.mean(axis=0)
                a, b = np.triu_indices(y.shape[1])
                apart = y - mean
                yield pa.RecordBatch.from_pydict({"a": a, "b": b, "n": np.full(len(a), len(y)), "together": (apart.T @ apart)[a, b],
                                                  "mean_a": mean[a], "mean_b": mean[b]})

    parts = whitened.select("whitened").mapInArrow(scatter, "a long, b long, n long, together double, mean_a double, mean_b double")
    n, a, b = F.col("n"), F.col("mean_a"), F.col("mean_b")
    pairs = parts.groupBy("a", "b").agg(((F.sum("together") + F.sum(n * a * b) - F.sum(n * a) * F.sum(n * b) / F.sum(n)) / F.sum(n)).alias("covariance"))
    one = F.when(F.col("a") == F.col("b"), 1.0).otherwise(0.0)
    return pairs.agg(F.coalesce(F.max(F.abs(F.col("covariance") - one)), F.lit(0.0))).first()[0]


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each complete vector of ``rows`` (vec_id, embedding) on the leading components of all of them.

    vec_id, n (vectors fitted), deviation, whitened, explained (each component's share of the total
    variance) and identity_error (how far the covariance of ``whitened`` is from the identity).
    Vectors that are null, have null or non-finite entries or another length than most are left out;
    repeated rows count as often as they occur. Components without spread are left out too, so equal
    vectors have none. An empty table gives no rows.
    """
    steps = vectors.complete(rows).select("vec_id", vectors.fixed_point("embedding", SCALE).alias("steps"))
    model = fit(steps, components)
    schema = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    whitened = apply(steps, model)
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return whitened.select("vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"),
                           F.lit(identity_error(whitened)).alias("identity_error"))
