"""Whiten embeddings: project them on the leading eigenvectors of their
covariance and scale every projection to unit variance.

The covariance is never formed.  The solver in :mod:`jacobi_davidson` asks for
its products with a few vectors, and each such product is one pass over the
centred rows, summed up where they lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.jacobi_davidson import leading_eigenpairs
from dockline.llm.staging import staged

#: Rows in one matrix product.
ROWS = 2048
#: Eigenvalues below this share of the largest are rounding, not variance.
LEAST_SHARE = 1e-12


def whole_numbers(vector: Column | str, scale: int = 64, shift: int = 0) -> Column:
    """``floor(scale * entry) + shift`` of every entry, as longs.

    NULL if the vector is NULL, empty, or has an entry that is NULL or not
    finite.  Whole numbers add up exactly, in any order and over any number of rows.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c)
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift)
    return F.when((F.size(vector) > 0) & F.forall(vector, finite), whole)


@dataclass
class Whitening:
    """What :func:`fit_whitening` found, for vectors of ``len(sums)`` entries."""

    rows: int
    sums: list[int]
    #: One column for each component: its unit eigenvector.
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    #: Largest entry of the whitened covariance less the identity.
    identity_error: float

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean, as a whole number and the rest, which keeps differences exact."""
        near = np.array([total // self.rows for total in self.sums], np.int64)
        return near, np.array([(total - int(m) * self.rows) / self.rows for total, m in zip(self.sums, near)])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of rows and the exact total of every dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                totals = _matrix(batch.column(0)).sum(0)
                yield pa.RecordBatch.from_pydict({"place": np.arange(-1, len(totals)), "total": np.append(len(batch), totals)})

    found = dict(vectors.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total")).collect())
    return found.pop(-1, 0), [found[i] for i in sorted(found)]


def _narrowest(rows: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest type that holds them."""
    for kind in ("<i1", "<i2", "<i4"):
        if np.array_equal(small := rows.astype(kind), rows):
            return small
    return rows


def _packed(vectors: DataFrame, near: np.ndarray) -> DataFrame:
    """The rows less ``near``, many to a block: ``kind, block``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                block = _narrowest(_matrix(batch.column(0).slice(start, ROWS)) - near)
                yield pa.RecordBatch.from_pydict({"kind": [block.dtype.str], "block": [block.tobytes()]})

    return staged(vectors.mapInArrow(pack, "kind string, block binary"), "centred")


def _total(blocks: DataFrame, rest: np.ndarray, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks of centred rows."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for kind, block in zip(batch["kind"], batch["block"]):
                found = part(np.frombuffer(block, kind).reshape(-1, len(rest)) - rest)
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    found = blocks.mapInPandas(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("place")["value"].to_numpy()


def fit_whitening(vectors: DataFrame, most_components: int = 16) -> Whitening | None:
    """Fit on the rows of ``vectors``, whose one column is an array of longs.

    All arrays must be of one length and without NULLs.  Without rows there is
    nothing to fit: the result is None.  Directions without variance are no components,
    so few rows may give fewer than ``most_components``.
    """
    vectors = staged(vectors, "vectors")
    rows, sums = _sums(vectors)
    if not rows:
        return None
    fitted = Whitening(rows, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0, 0.0)
    near, rest = fitted.centre()
    blocks = _packed(vectors, near)

    def product(x: np.ndarray) -> np.ndarray:
        return _total(blocks, rest, lambda centred: centred.T @ (centred @ x)).reshape(x.shape) / rows

    fitted.total_variance = float(_total(blocks, rest, lambda centred: (centred * centred).sum(0)).sum() / rows)
    if fitted.total_variance == 0:
        return fitted
    values, components = leading_eigenpairs(product, len(sums), most_components)
    real = values > LEAST_SHARE * values[0]
    fitted.eigenvalues, fitted.components = values[real], components[:, real]
    scaled = fitted.components / np.sqrt(fitted.eigenvalues)
    fitted.identity_error = float(abs(scaled.T @ product(scaled) - np.eye(scaled.shape[1])).max())
    return fitted


def whitened(vector: Column | str, fitted: Whitening) -> Column:
    """The vector's coordinates on all components: an array of doubles, each of
    mean 0 and variance 1 over the fitted rows."""
    near, rest = fitted.centre()
    scaled = fitted.components / np.sqrt(fitted.eigenvalues)

    @F.arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = (_matrix(batch) - near - rest) @ scaled if len(batch) else np.zeros((0, scaled.shape[1]))
            ends = np.arange(len(batch) + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.ListArray.from_arrays(ends, found.ravel())

    # So marked, the projection is not made once more to drop rows without coordinates.
    return project.asNondeterministic()(vector)


def whiten(rows: DataFrame, vector: str, most_components: int = 16) -> tuple[DataFrame, Whitening | None]:
    """``rows`` with a column ``whitened``, and the fit.

    The column ``vector`` holds arrays of longs (:func:`whole_numbers`).  Rows
    whose array is NULL or shorter than the longest are left out.  The fit is
    on each distinct array once, so copies weigh nothing.
    """
    rows = staged(rows, "whole-vectors")  # made once, read three times
    full = rows.agg(F.max(F.size(vector))).first()[0] or 0
    rows = rows.where(F.col(vector).isNotNull() & (F.size(vector) == full))
    fitted = fit_whitening(rows.select(vector).distinct(), most_components)
    if fitted is None:
        return rows.withColumn("whitened", F.lit(None).cast("array<double>")), None
    return rows.withColumn("whitened", whitened(vector, fitted)), fitted
