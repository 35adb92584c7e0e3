"""PCA whitening: centre embeddings, project onto principal components and scale to unit variance.

Spark computes the mean and then the covariance matrix from per-partition sums. Only these
aggregates are collected, so their size depends on the dimensionality rather than the row count.
`qdwh` computes the principal components, which are then broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    desc,
    lit,
    posexplode,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from synthledger.llm import qdwh
from synthledger.llm.corpus import stored
from synthledger.operators.frames import coalesce_for_sketch

# A function applied to a matrix with one vector per row.
BlockTransform = Callable[[np.ndarray], np.ndarray]

# Limits the covariance matrix and the broadcast model to 128 MB each.
MAX_DIMENSIONS = 4096
# Variance below this fraction of the total is rounding error, which scaling would amplify.
MIN_EXPLAINED_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted on `count` vectors with the given `mean`.

    `components` holds the top principal components as columns, and `variances` their variances.
    `total_variance` also includes the discarded components.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def weights(self) -> np.ndarray:
        """The whitening matrix to apply to centred vectors."""
        return self.components / np.sqrt(self.variances)


def deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Return the distinct valid `embedding` values, so that duplicates do not bias `fit`."""
    return stored(
        rows.filter(_is_valid_vector(_get_most_common_dimension(rows)))
        .select("embedding")
        .distinct()
    )


def fit(rows: DataFrame, components: int = MAX_DIMENSIONS) -> WhiteningModel:
    """Fit a whitening model on `embedding`, including duplicates, using the population covariance.

    Vectors are skipped if they are null or empty, contain a null or non-finite element, or differ
    from the most common length (the largest in a tie). Zero-variance directions are dropped, so an
    empty table or a single vector yields no components. Components with equal variance form an
    arbitrary orthonormal basis of their subspace. Signs are normalised so that each component's
    largest element by magnitude is positive.
    """
    dimensions = _get_most_common_dimension(rows)
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors may have {MAX_DIMENSIONS} dimensions, not {dimensions}"
        )
    valid_df = rows.filter(_is_valid_vector(dimensions))
    sums = _summed(
        valid_df, dimensions, lambda block: _prepend_ones_column(block).sum(axis=0)
    )
    initial_mean = sums[1:] / sums[0] if len(sums) else np.zeros(dimensions)
    count, residual_mean, covariance = _compute_moments(
        valid_df, dimensions, lambda block: block - initial_mean
    )
    mean = initial_mean + residual_mean
    variances, eigenvectors = qdwh.top_eigenpairs(covariance, components)
    keep_mask = variances > MIN_EXPLAINED_VARIANCE_RATIO * covariance.trace()
    signs = [np.sign(vector[np.abs(vector).argmax()]) for vector in eigenvectors.T]
    return WhiteningModel(
        count,
        mean,
        (eigenvectors * signs)[:, keep_mask],
        variances[keep_mask],
        covariance.trace(),
    )


def whiten(rows: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add a `whitened` array column with one value per model component, without a shuffle.

    The column is null for vectors that `fit` would skip, and replaces any existing column of that
    name. Other columns and duplicate rows are preserved, and empty input yields empty output.
    """
    transform = _broadcast_whitening_transform(rows.sparkSession, model)
    dimensions = len(model.mean)

    def project(vectors: pa.Array) -> pa.Array:
        values = transform(_vectors_to_matrix(vectors, dimensions))
        sizes = vectors.is_valid().to_numpy(zero_copy_only=False) * values.shape[1]
        offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        return pa.ListArray.from_arrays(offsets, values.ravel(), mask=vectors.is_null())

    valid_embedding = when(_is_valid_vector(dimensions), col("embedding"))
    whiten_udf = arrow_udf(project, "array<double>").asNondeterministic()
    return rows.withColumn("whitened", whiten_udf(valid_embedding))


def identity_error(rows: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity."""
    transform = _broadcast_whitening_transform(rows.sparkSession, model)
    dimensions = len(model.mean)
    _, _, covariance = _compute_moments(
        rows.filter(_is_valid_vector(dimensions)), dimensions, transform
    )
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def exact_squared_deviation(training_df: DataFrame) -> Column:
    """Return the sum of (n * x - S)^2 over the elements x of an integer `embedding`.

    n is the number of vectors in `training_df` and S is their element-wise sum, so the result is
    exactly n^2 times the squared distance from their mean. It is null on 64-bit overflow.
    """
    per_dimension = training_df.select(posexplode("embedding")).groupBy("pos")
    totals = sorted(
        per_dimension.agg(F.count("*"), try_sum("col")).take(MAX_DIMENSIONS)
    )
    count = lit(max((row_count for _, row_count, _ in totals), default=0)).cast("long")
    sums = lit([total for _, _, total in totals]).cast("array<long>")
    deviations = zip_with(
        "embedding", sums, lambda x, s: try_subtract(try_multiply(count, x), s)
    )
    zero = lit(0).cast("long")
    return aggregate(deviations, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))


def _broadcast_whitening_transform(
    spark: SparkSession, model: WhiteningModel
) -> BlockTransform:
    """Broadcast the model and return a function that whitens a block of vectors on executors."""
    broadcast_model = spark.sparkContext.broadcast((model.mean, model.weights))

    def whiten_block(block: np.ndarray) -> np.ndarray:
        mean, weights = broadcast_model.value
        return (block - mean) @ weights

    return whiten_block


def _is_finite() -> Column:
    # array_contains returns null if there is no match and an element is null, which rejects arrays
    # containing nulls. Spark orders NaN above all other values, so the array_max check rejects it.
    has_no_nulls = ~array_contains("embedding", np.inf)
    return (
        has_no_nulls
        & (array_min("embedding") > -np.inf)
        & (array_max("embedding") < np.inf)
    )


def _is_valid_vector(dimensions: int) -> Column:
    return (F.size("embedding") == dimensions) & _is_finite()


def _get_most_common_dimension(rows: DataFrame) -> int:
    length_counts_df = (
        rows.filter(_is_finite()).groupBy(F.size("embedding").alias("length")).count()
    )
    most_common = length_counts_df.orderBy(desc("count"), desc("length")).first()
    return most_common["length"] if most_common else 0


def _compute_moments(
    rows: DataFrame, dimensions: int, centre_fn: BlockTransform
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the count, mean and covariance of valid vectors after `centre_fn`, in one pass.

    Centring before multiplying avoids precision loss when the mean is far from zero. Prepending a
    column of ones lets the same Gram matrix also provide the count and the residual mean.
    """
    size = 1 + centre_fn(np.empty((0, dimensions))).shape[1]

    def compute_lower_gram(block: np.ndarray) -> np.ndarray:
        values = _prepend_ones_column(centre_fn(block))
        return (values.T @ values)[np.tri(size, dtype=bool)]

    sums = _summed(rows, dimensions, compute_lower_gram)
    moments = np.zeros((size, size))
    count = int(sums[0]) if len(sums) else 0
    if count:
        moments[np.tri(size, dtype=bool)] = sums / count
        moments += np.tril(moments, -1).T
    residual_mean = moments[0, 1:]
    return (
        count,
        residual_mean,
        moments[1:, 1:] - np.outer(residual_mean, residual_mean),
    )


def _prepend_ones_column(block: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(block)), block])


def _summed(rows: DataFrame, dimensions: int, block_fn: BlockTransform) -> np.ndarray:
    """Sum `block_fn` over all blocks of vectors, returning an empty array if there are none."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            block_fn(_vectors_to_matrix(batch["embedding"], dimensions))
            for batch in batches
        )
        if np.ndim(total):
            yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    vectors_df = coalesce_for_sketch(rows.select("embedding"))
    partial_sums_df = vectors_df.mapInArrow(sum_partition, "cell long, value double")
    sums_df = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value"))
    return sums_df.toArrow().sort_by("cell")["value"].to_numpy()


def _vectors_to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per non-null vector."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(vectors) - vectors.null_count, dimensions)
