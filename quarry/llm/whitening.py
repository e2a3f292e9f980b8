"""Whiten vectors: uncorrelated components of unit variance, from a bidiagonalisation of the centred rows.

Golub-Kahan-Lanczos steps need only products of the rows with one vector at a time. The
rows stay where they are, packed into blocks; the driver holds the small side alone: one
vector per step, as wide as a row, and the bidiagonal matrix, whose singular vectors give
the components and whose singular values give their deviations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

# Rows are packed into blocks of about this many bytes, each one matrix product.
BLOCK_BYTES = 8 * 1024 * 1024

# A direction whose length is below this part of the longest one counts as zero.
NEGLIGIBLE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``(vector - sums / n) @ components.T / deviations`` has unit covariance.

    ``sums`` holds the exact sum of each dimension where vectors are whole numbers below
    2**53. ``components`` has one unit row per component, by falling variance. ``explained``
    is each component's part of the total variance. ``identity_error`` is the largest
    difference between the covariance of the whitened fit rows and the identity matrix.
    """

    n: int
    sums: list[int | float]
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as a whole part and a rest, so that subtracting them in turn rounds once, not twice."""
        whole = [round(s / self.n) for s in self.sums]
        return np.array(whole, float), np.array([(s - self.n * w) / self.n for s, w in zip(self.sums, whole)])


def usable(vector: Column) -> Column:
    """True for a vector that is neither null nor empty and holds finite numbers only."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))

    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into blocks, each the bytes of one matrix of doubles."""
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([np.concatenate(held).tobytes()], pa.large_binary())], ["block"])

    for batch in batches:
        values = batch.column(0).flatten().cast(pa.float64(), safe=False).to_numpy()
        held.append(values)
        size += values.nbytes
        if size >= BLOCK_BYTES:
            yield packed()
            held, size = [], 0
    if size:
        yield packed()


def _summed(blocks: DataFrame, width: int, part) -> list[np.ndarray]:
    """The sum over all blocks of the arrays that ``part`` makes of a block; one row per task reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                # A view, not a copy: the block's bytes are the matrix.
                found = part(np.frombuffer(block.as_buffer(), np.float64).reshape(-1, width))
                total = found if total is None else [a + b for a, b in zip(total, found)]
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([np.asarray(x, np.float64).ravel()]) for x in total], [f"p{i}" for i in range(len(total))])

    names = part(np.zeros((0, width)))
    schema = ", ".join(f"p{i} array<double>" for i in range(len(names)))
    rows = blocks.mapInArrow(run, schema).collect()
    return [np.array([np.sum([row[i] for row in rows], 0)]).reshape(np.shape(x)) for i, x in enumerate(names)]


def _bidiagonalise(blocks: DataFrame, width: int, centre: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Bidiagonal matrix ``b`` and right vectors ``v`` (columns) with ``rows @ v = u @ b`` and orthonormal ``u``.

    A left vector has an entry per row, so it is never stored: it is ``rows @ c`` for a
    short vector ``c`` that the driver keeps. Each step is one pass over the rows, which
    makes the new left vector from ``c`` and multiplies the transposed rows with it. Both
    sides are made orthogonal to all their earlier vectors. Where a direction runs out, a
    new random one starts, so repeated singular values are found as often as they occur.
    """
    whole, rest = centre
    rng = np.random.default_rng(0)
    v, c, images = (np.zeros((width, 0)) for _ in range(3))
    b = np.zeros((width, width))
    new, longest = rng.standard_normal(width), 0.0
    for step in range(width):
        for _ in range(2):
            new -= v @ (v.T @ new)
        new /= np.linalg.norm(new)
        v = np.column_stack([v, new])
        left = new - c @ (images.T @ new)

        def products(rows: np.ndarray, left=left, c=c) -> list[np.ndarray]:
            rows = rows - whole - rest
            u = rows @ left
            return [rows.T @ u, (rows @ c).T @ u, u @ u]

        image, overlap, square = _summed(blocks, width, products)
        # What rounding left of the earlier left vectors goes too.
        left, image = left - c @ overlap, image - images @ overlap
        length = float(np.sqrt(max(square - overlap @ overlap, 0.0)))
        longest = max(longest, length)
        b[:step, step] = images.T @ new
        if length <= NEGLIGIBLE * longest or not longest:
            length, left, image = 1.0, np.zeros(width), np.zeros(width)
        else:
            b[step, step] = length
        c, images = np.column_stack([c, left / length]), np.column_stack([images, image / length])
        new = image / length - v @ (v.T @ image) / length
        if np.linalg.norm(new) <= NEGLIGIBLE * longest:
            new = rng.standard_normal(width)
    return b, v


def fit_whitening(vectors: DataFrame, vector_col: str, components: int = 16) -> Whitening | None:
    """Fit the leading ``components`` on each distinct vector once.

    Vectors of a width other than the commonest one (the larger of two equally common)
    and unusable ones are left out. Repeated vectors are dropped before they are shuffled.
    The work is one pass per dimension of the vectors, however many rows there are.
    Components without variance are left out, so constant or few vectors give fewer of
    them, or none. The result is None when there is no usable vector.
    """
    rows = vectors.where(usable(F.col(vector_col))).select(F.col(vector_col).alias("vector"))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return None
    width = widths["width"]
    distinct = rows.where(F.size("vector") == width).distinct()
    blocks = cut_lineage(distinct.mapInArrow(_blocks, "block binary"), "whitening-rows")
    whole = vectors.schema[vector_col].dataType.elementType.typeName() not in ("float", "double")
    rows_in, sums = _summed(blocks, width, lambda x: [np.float64(len(x)), x.sum(0)])
    n, sums = int(rows_in), [int(s) if whole else float(s) for s in sums]
    fit = Whitening(n, sums, np.zeros((0, width)), np.zeros(0), np.zeros(0), 0.0)
    b, v = _bidiagonalise(blocks, width, fit.centre())
    _, lengths, right = np.linalg.svd(b)
    count = min(components, int((lengths > NEGLIGIBLE * lengths[0]).sum())) if lengths[0] else 0
    found = (v @ right.T).T[:count]
    fit = Whitening(n, sums, found, lengths[:count] / np.sqrt(n), lengths[:count] ** 2 / max((lengths**2).sum(), 1e-300), 0.0)
    if not count:
        return fit
    whitened = _whitener(fit)

    def moments(x: np.ndarray) -> list[np.ndarray]:
        w = whitened(x)
        return [w.sum(0), w.T @ w]

    total, products = _summed(blocks, width, moments)
    error = np.abs(products / n - np.outer(total, total) / n**2 - np.eye(count)).max()
    return Whitening(n, sums, found, fit.deviations, fit.explained, float(error))


def _whitener(fit: Whitening):
    (whole, rest), scaled = fit.centre(), (fit.components / fit.deviations[:, None]).T

    def whitened(x: np.ndarray) -> np.ndarray:
        return (x - whole - rest) @ scaled

    return whitened


def whitened(vector: Column, fit: Whitening) -> Column:
    """The whitened coordinates of ``vector`` as an array of doubles; vectors must be usable and of the fitted width."""
    transform = _whitener(fit)

    @F.pandas_udf("array<double>")
    def coordinates(batch: pd.Series) -> pd.Series:
        if batch.empty:
            return pd.Series([], dtype=object)
        return pd.Series(list(transform(np.stack(batch.to_numpy()).astype(np.float64))))

    return coordinates(vector)
