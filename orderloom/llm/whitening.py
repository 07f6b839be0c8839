"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Spark aggregates the mean and then the centred covariance, so only one d x d matrix is collected to the driver,
regardless of row count. Its eigenvectors are computed by :mod:`~orderloom.llm.spectral`, and the resulting projection
is broadcast.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.spectral import leading_eigenpairs

# The covariance matrix takes 8 * dimensions ** 2 bytes in every task and on the driver.
MAX_DIMENSIONS = 4096

# Variances below this fraction of the largest are indistinguishable from rounding error.
_VARIANCE_TOLERANCE = 1e-12
_ENTRIES_PER_SLICE = 1 << 21


class Moments(NamedTuple):
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA model. The columns of ``components`` are unit eigenvectors, sorted by descending ``variances``."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def fit_whitening(
    df: DataFrame, vector_col: str = "embedding", num_components: int | None = None
) -> WhiteningModel:
    """Fit the top ``num_components`` principal components (all by default) using :func:`compute_moments`.

    Zero-variance directions cannot be whitened and are dropped, so the model may have fewer components, or none if
    there are fewer than two distinct vectors. Components with equal variance form an arbitrary orthonormal basis of
    their eigenspace.
    """
    count, mean, covariance = compute_moments(df, vector_col)
    variances, eigenvectors = leading_eigenpairs(
        covariance, len(mean) if num_components is None else num_components
    )
    has_variance = variances > _VARIANCE_TOLERANCE * variances.max(initial=0)
    return WhiteningModel(
        count,
        mean,
        eigenvectors[:, has_variance],
        variances[has_variance],
        float(np.trace(covariance)),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector, projected onto each component and divided by its standard deviation.

    The result is null if the vector is null or empty, contains a null or non-finite entry, or does not match the
    model's dimensions. Each row, including duplicates, is transformed independently. An existing ``whitened`` column
    is overwritten, and empty input returns an empty DataFrame.
    """
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.mean, model.components / np.sqrt(model.variances))
    )

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mean, weights = broadcast_params.value
        for vectors in _iter_slices(batches, len(mean)):
            values = (_as_matrix(vectors, len(mean)) - mean) @ weights
            end_offsets = (
                np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))
                * weights.shape[1]
            )
            yield pa.ListArray.from_arrays(
                np.append(0, end_offsets), values.ravel(), mask=vectors.is_null()
            )

    valid_vector = F.when(
        is_finite(vector_col) & (F.size(vector_col) == len(model.mean)),
        F.col(vector_col),
    )
    # The UDF is deterministic, but marking it nondeterministic stops Spark re-evaluating it for filters on its output.
    return df.withColumn(
        "whitened",
        F.arrow_udf(project, "array<double>").asNondeterministic()(valid_vector),
    )


def compute_moments(df: DataFrame, vector_col: str = "embedding") -> Moments:
    """Compute the moments of a numeric array column in two passes, centring the vectors before multiplying them.

    Uses only vectors whose entries are all finite, and among those only the most common length (the longer on a tie).
    Duplicate rows are included. If no vectors qualify, returns a count of 0 and empty arrays.
    """
    finite_vectors = df.filter(is_finite(vector_col)).select(
        F.col(vector_col).alias("vector")
    )
    length_counts = finite_vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, count = length_counts.orderBy(
        F.desc("count"), F.desc("length")
    ).first() or (0, 0)
    if not count:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(f"Vectors have at most {MAX_DIMENSIONS} dimensions.")
    vectors = finite_vectors.filter(F.size("vector") == dimensions)
    mean = _sum_over_slices(
        vectors, dimensions, lambda matrix: matrix.sum(axis=0) / count
    )

    def compute_partial_covariance(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        return (centred.T @ centred)[np.triu_indices(dimensions)] / count

    upper = np.zeros((dimensions, dimensions))
    upper[np.triu_indices(dimensions)] = _sum_over_slices(
        vectors, dimensions, compute_partial_covariance
    )
    if not np.isfinite(upper).all():
        raise OverflowError(
            "The squares of the vectors' entries exceed double precision."
        )
    return Moments(count, mean, upper + np.triu(upper, 1).T)


def is_finite(vector_col: str) -> Column:
    """Check that an array is non-empty and contains only finite numbers."""
    # NaN sorts above infinity, and array_max ignores nulls.
    is_bounded = (F.array_max(vector_col) < float("inf")) & (
        F.array_min(vector_col) > float("-inf")
    )
    return F.coalesce(
        is_bounded & (F.size(F.array_compact(vector_col)) == F.size(vector_col)),
        F.lit(False),
    )


def _sum_over_slices(
    vectors: DataFrame, dimensions: int, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``func`` element-wise over all slices of the vectors, first within each partition and then across them."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = _iter_slices((batch["vector"] for batch in batches), dimensions)
        total = sum(func(_as_matrix(chunk, dimensions)) for chunk in slices)
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"cell": np.arange(len(total), dtype=np.int32), "value": total}
            )

    cell_sums = (
        vectors.mapInArrow(sum_partition, "cell int, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return cell_sums.toArrow().sort_by("cell")["value"].to_numpy()


def _iter_slices(batches: Iterator[pa.Array], dimensions: int) -> Iterator[pa.Array]:
    rows_per_slice = _ENTRIES_PER_SLICE // max(dimensions, 1)
    return (
        batch.slice(start, rows_per_slice)
        for batch in batches
        for start in range(0, len(batch), rows_per_slice)
    )


def _as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert the non-null vectors to a float64 matrix with one row per vector."""
    entries = pc.list_flatten(vectors).to_numpy().astype(float)
    return entries.reshape(len(vectors) - vectors.null_count, dimensions)
