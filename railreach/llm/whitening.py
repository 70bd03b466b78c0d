"""PCA whitening: rotate and scale embeddings so their components are uncorrelated with unit variance.

Each task computes the moments of its own partition. These are merged by a two-level tree
aggregation, so the driver receives a single matrix regardless of the number of tasks. The driver
computes the principal components with `qdwh` and broadcasts the projection. Vectors are never
shuffled, and the fit uses every valid vector.

A vector is invalid if it is null or empty, contains a null, NaN or infinite entry or one with
magnitude above 1e60, or does not have the fitted dimension.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railreach.functions import ColumnOrName, as_column
from railreach.llm.arrays import lengths_to_offsets
from railreach.llm.qdwh import leading_eigenpairs, eigenvalue_tolerance

#: The covariance matrix is collected to the driver and takes 128 MB at this dimension.
MAX_DIMENSIONS = 4096

_MAX_ABS_VALUE = 1e60
_NUM_MERGE_TASKS = 16


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix of a set of vectors."""

    rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        mean = vectors.sum(axis=0) / max(len(vectors), 1)
        centered = vectors - mean
        return cls(len(vectors), mean, centered.T @ centered)

    def __add__(self, other: Moments) -> Moments:
        """Merge two sets of moments without forming uncentered products (Chan, Golub and LeVeque 1979)."""
        num_rows = self.rows + other.rows
        delta = other.mean - self.mean
        weight = other.rows / max(num_rows, 1)
        between_scatter = np.outer(delta, delta) * (self.rows * weight)
        return Moments(
            num_rows,
            self.mean + delta * weight,
            self.scatter + other.scatter + between_scatter,
        )

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix (normalized by n rather than n - 1)."""
        return self.scatter / max(self.rows, 1)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform: the training `moments` and the leading `variances` and `components`."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls, vectors: DataFrame, components: int = MAX_DIMENSIONS
    ) -> WhiteningModel:
        """Fit up to `components` principal components of `embedding`, in descending order of variance.

        All valid rows are used, including duplicates. The fitted dimension is the most common vector
        length, with ties going to the longest. Zero-variance directions cannot be whitened and are
        dropped, so empty input, a single row or identical rows yield no components. Components with
        equal variance are returned in an arbitrary orthogonal basis.
        """
        is_finite = (
            f"forall(embedding, entry -> abs(double(entry)) <= {_MAX_ABS_VALUE})"
        )
        length_counts = (
            vectors.filter(is_finite)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        most_common_length = length_counts.filter("length > 0").agg(
            F.expr("max(struct(count, length)).length")
        )
        dimensions = most_common_length.first()[0] or 0
        if dimensions > MAX_DIMENSIONS:
            raise ValueError(
                f"Vectors have {dimensions} dimensions; the most is {MAX_DIMENSIONS}."
            )

        moments = compute_moments(vectors, "embedding", dimensions)
        variances, eigenvectors = leading_eigenpairs(moments.covariance, components)
        is_nonzero = (
            variances
            > eigenvalue_tolerance(moments.covariance)
            + eigenvalue_tolerance(moments.mean) ** 2
        )
        return cls(moments, variances[is_nonzero], eigenvectors[:, is_nonzero])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Return each row's `vec_id`, `embedding` and `whitened` vector, which is null for invalid input."""
        projection = self.components / np.sqrt(self.variances)
        broadcast_params = vectors.sparkSession.sparkContext.broadcast(
            (self.moments.mean, projection)
        )

        def project(embeddings: pa.Array) -> pa.Array:
            mean, matrix = broadcast_params.value
            is_valid, valid_vectors = _extract_valid_vectors(embeddings, len(mean))
            offsets = pa.array(
                lengths_to_offsets(is_valid * matrix.shape[1]), pa.int32()
            )
            values = pa.array(((valid_vectors - mean) @ matrix).ravel())
            return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on the result.
        project_udf = F.arrow_udf(project, "array<double>").asNondeterministic()
        return vectors.select(
            "vec_id",
            "embedding",
            project_udf(_to_double_array("embedding")).alias("whitened"),
        )

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        On the training data this is rounding error. On new data it measures drift.
        """
        num_components = len(self.variances)
        covariance = compute_moments(
            self.transform(vectors), "whitened", num_components
        ).covariance
        return float(np.abs(covariance - np.eye(num_components)).max(initial=0))


def compute_moments(
    vectors: DataFrame, column: ColumnOrName, dimensions: int
) -> Moments:
    """Compute the moments of the valid vectors in `column` that have length `dimensions`."""
    aggregate = partial(_compute_partition_moments, dimensions)
    merge = partial(_merge_partition_moments, dimensions)
    partial_moments = vectors.select(_to_double_array(column)).mapInArrow(
        aggregate, "moments binary"
    )
    for num_partitions in (_NUM_MERGE_TASKS, 1):
        partial_moments = partial_moments.repartition(num_partitions).mapInArrow(
            merge, "moments binary"
        )
    return _total(
        dimensions,
        _deserialize_moments(dimensions, partial_moments.toArrow().to_batches()),
    )


def _to_double_array(column: ColumnOrName) -> Column:
    return as_column(column).cast("array<double>")


def _extract_valid_vectors(
    embeddings: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix of the valid rows."""
    lengths = pc.list_value_length(embeddings).fill_null(0).to_numpy()
    is_valid = (lengths == dimensions) & (lengths > 0)
    values = embeddings.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = values.reshape(is_valid.sum(), dimensions)
    is_finite = (np.abs(matrix) <= _MAX_ABS_VALUE).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]


def _total(dimensions: int, partial_moments: Iterable[Moments]) -> Moments:
    return sum(partial_moments, Moments.of(np.empty((0, dimensions))))


def _compute_partition_moments(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        Moments.of(_extract_valid_vectors(batch.column(0), dimensions)[1])
        for batch in batches
    )
    yield from _serialize_moments(_total(dimensions, batch_moments))


def _merge_partition_moments(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield from _serialize_moments(
        _total(dimensions, _deserialize_moments(dimensions, batches))
    )


def _serialize_moments(moments: Moments) -> Iterator[pa.RecordBatch]:
    if moments.rows:
        values = np.concatenate([[moments.rows], moments.mean, moments.scatter.ravel()])
        yield pa.record_batch({"moments": [values.tobytes()]})


def _deserialize_moments(
    dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Moments]:
    for batch in batches:
        for serialized in batch["moments"]:
            [num_rows], mean, scatter = np.split(
                np.frombuffer(serialized.as_buffer()), [1, 1 + dimensions]
            )
            yield Moments(int(num_rows), mean, scatter.reshape(dimensions, dimensions))
