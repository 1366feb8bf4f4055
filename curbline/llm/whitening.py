"""PCA whitening: centre embeddings and scale their principal components to unit variance.

The covariance matrix is never materialized. :mod:`~curbline.llm.jacobi_davidson` only needs its
product with a tall-and-skinny block of vectors, and each task accumulates ``X'(X block)`` over its
partition of the centred vectors. The cost of a pass is therefore linear in the dimension, and
nothing larger than a block is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    isnull,
    posexplode,
    shiftright,
    size,
)

from curbline.llm.batches import lengths_to_offsets
from curbline.llm.corpus import checkpoint_and_cleanup
from curbline.llm.jacobi_davidson import largest_eigenpairs
from curbline.sources.files import FileSystemClient

_MACHINE_EPSILON = float(np.finfo(float).eps)
# Variances below this fraction of the largest are too close to rounding noise to divide by.
_MIN_VARIANCE = 1e-11
# Elements per tile (2 MB of doubles).
_MAX_TILE_ELEMENTS = 2**18


def valid_vector_lengths(vectors: pa.Array) -> np.ndarray:
    """Return the length of each vector, or 0 if it is null or has a non-finite element."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    invalid_cumsum = lengths_to_offsets(
        ~np.isfinite(vectors.flatten().to_numpy(zero_copy_only=False))
    )
    return np.where(
        np.diff(invalid_cumsum[lengths_to_offsets(lengths)]) == 0, lengths, 0
    )


def as_matrix(vectors: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid vectors of length ``dimension`` as matrix rows, and their boolean mask."""
    valid = (valid_vector_lengths(vectors) == dimension) & (dimension > 0)
    return (
        vectors.filter(valid).flatten().to_numpy().reshape(valid.sum(), dimension),
        valid,
    )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform, with statistics of its ``count`` training vectors.

    The mean is ``pivot + offset``, stored in two parts to avoid precision loss when centring.
    The columns of ``components`` are unit eigenvectors of the covariance, in descending order of
    ``variances``, and ``residuals`` holds the residual of each eigenpair. ``identity_error`` is the
    maximum absolute difference between the whitened covariance and the identity matrix.
    """

    count: int
    pivot: np.ndarray
    offset: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray
    residuals: np.ndarray
    identity_error: float

    @property
    def dimension(self) -> int:
        return len(self.pivot)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the transform as a JSON file, for reuse on new vectors and search queries."""
        payload = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        FileSystemClient(spark).write_note(path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a transform written by :meth:`save`. The round trip is bit-exact."""
        payload = FileSystemClient(spark).read_note(path)
        if not payload:
            raise FileNotFoundError(f"no whitening is saved at {path}")
        arrays = {
            name: np.array(value)
            for name, value in payload.items()
            if isinstance(value, list)
        }
        components = arrays["components"].reshape(
            len(payload["pivot"]), len(payload["variances"])
        )
        return cls(**{**payload, **arrays, "components": components})


def fit_whitening(
    df: DataFrame, num_components: int = 16, vector_col: str = "embedding"
) -> Whitening:
    """Fit on all valid vectors of the most common dimension, breaking ties by largest dimension.

    Vectors are not deduplicated, and the population covariance is used. Residuals converge to the
    precision of the matrix products, a small multiple of machine epsilon. Zero-variance directions
    can't be whitened, so low-rank data may yield fewer than ``num_components`` components, and
    fewer than two vectors yield none. Each component's largest-magnitude entry is positive; the
    basis for tied variances is arbitrary. Other columns are ignored.
    """
    tiles = _Tiles(df.select(col(vector_col).cast("array<double>")))
    count, dimension = tiles.rows, tiles.dimension
    if not count:
        empty = np.empty(0)
        return Whitening(0, empty, empty, 0.0, empty, np.empty((0, 0)), empty, 0.0)

    pivot = tiles.mean(lambda rows: rows.sum(axis=0))

    def sum_moments(rows: np.ndarray) -> np.ndarray:
        shifted = rows - pivot
        return np.append(shifted.sum(axis=0), np.square(shifted).sum())

    offset, (mean_square,) = np.split(tiles.mean(sum_moments), [dimension])
    if not math.isfinite(mean_square):
        raise OverflowError("the vectors' variance is too large for a double")
    # The offset is only the pivot's rounding error, so there is no catastrophic cancellation.
    total_variance = max(0.0, mean_square - offset @ offset)

    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        def multiply_tile(rows: np.ndarray) -> np.ndarray:
            centred = rows - pivot - offset
            return centred.T @ (centred @ block)

        return tiles.mean(multiply_tile).reshape(block.shape)

    # The rounding error of a sum grows with the square root of the number of terms.
    tolerance = _MACHINE_EPSILON * (32 + math.sqrt(dimension) + math.sqrt(tiles.count))
    eigenpairs = largest_eigenpairs(
        multiply_by_covariance, dimension, num_components, tolerance
    )
    has_variance = eigenpairs.values > _MIN_VARIANCE * eigenpairs.values[0]
    variances = eigenpairs.values[has_variance]
    directions = eigenpairs.vectors[:, has_variance]
    directions *= np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(has_variance.sum())]
    )
    projection = directions / np.sqrt(variances)

    def compute_whitened_gram(rows: np.ndarray) -> np.ndarray:
        whitened = (rows - pivot - offset) @ projection
        return whitened.T @ whitened

    errors = np.abs(tiles.mean(compute_whitened_gram) - np.eye(len(variances)).ravel())
    return Whitening(
        count=count,
        pivot=pivot,
        offset=offset,
        total_variance=float(total_variance),
        variances=variances,
        components=directions,
        residuals=eigenpairs.residuals[has_variance],
        identity_error=float(errors.max(initial=0.0)),
    )


def whiten(
    df: DataFrame, whitening: Whitening, vector_col: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector's principal component scores, scaled to unit variance.

    All input rows are preserved. Null, non-finite and wrong-length vectors produce null.
    An existing ``whitened`` column is overwritten, and empty input produces empty output.
    """
    projection = whitening.components / np.sqrt(whitening.variances)
    pivot, offset, (dimension, num_components) = (
        whitening.pivot,
        whitening.offset,
        projection.shape,
    )

    @arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        rows, valid = as_matrix(column, dimension)
        values = ((rows - pivot - offset) @ projection).ravel()
        list_offsets = pa.array(lengths_to_offsets(valid) * num_components, pa.int32())
        return pa.ListArray.from_arrays(list_offsets, values, mask=pa.array(~valid))

    # Mark the UDF nondeterministic so Spark runs it once, even if a filter and a select both use it.
    whitened = project.asNondeterministic()(col(vector_col).cast("array<double>"))
    return df.withColumn("whitened", whitened)


def exact_deviation(df: DataFrame, whitening: Whitening, vector_col: str) -> Column:
    """Return each vector's squared distance from the mean, scaled by the squared vector count.

    ``df`` must hold the integer vectors ``whitening`` was fitted on. The scaling makes the result
    an exact integer. It is null if the vector can't be whitened or the result overflows a long.
    """
    count = whitening.count
    dimension = whitening.dimension
    vector = col(vector_col)
    is_complete = (size(vector) == dimension) & ~exists(vector, isnull)
    entries = df.filter(is_complete).select(posexplode(vector).alias("axis", "entry"))
    # Sum the high and low bits separately to avoid overflow.
    halves = (shiftright("entry", 26), col("entry").bitwiseAND(2**26 - 1))
    sums = sorted(entries.groupBy("axis").agg(*map(F.sum, halves)).collect())
    means = np.array(
        [divmod((high << 26) + low, count) for _, high, low in sums], np.int64
    )
    quotient, remainder = means.reshape(-1, 2).T

    @arrow_udf("long")
    def deviation(column: pa.Array) -> pa.Array:
        rows, valid = as_matrix(column, dimension)
        deviations = np.zeros(len(column), np.int64)
        deviations[valid] = np.square((rows - quotient) * count - remainder).sum(axis=1)
        valid[valid] = (
            np.square((rows - quotient) * float(count) - remainder).sum(axis=1)
            < 2.0**63
        )
        return pa.array(deviations, mask=~valid | (deviations < 0))

    return deviation(vector)


class _Tiles:
    """Valid vectors of the most common ``dimension``, packed into matrices of bounded size.

    Each pass reads the tiles without conversion. ``count`` tiles hold ``rows`` vectors in total.
    """

    def __init__(self, df: DataFrame):
        def pack_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dimension in set(valid_vector_lengths(batch[0]).tolist()) - {0}:
                    matrix, _ = as_matrix(batch[0], dimension)
                    for tile in np.array_split(
                        matrix, 1 + matrix.size // _MAX_TILE_ELEMENTS
                    ):
                        columns = [[dimension], [len(tile)], [tile.tobytes()]]
                        yield pa.record_batch(columns, ["dimension", "height", "tile"])

        tiles = checkpoint_and_cleanup(
            df.mapInArrow(pack_tiles, "dimension long, height long, tile binary")
        )
        sizes = tiles.groupBy("dimension").agg(
            F.sum("height").alias("rows"), F.count("*")
        )
        most_common = sizes.orderBy(desc("rows"), desc("dimension")).first()
        self.dimension, self.rows, self.count = most_common or (0, 0, 0)
        self._tiles = tiles.filter(col("dimension") == self.dimension).select("tile")

    def mean(self, tile_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``tile_fn`` over all tiles on the executors; return the flattened mean per vector."""
        dimension = self.dimension

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for tile in batch["tile"]:
                    partial_sum = np.ravel(
                        tile_fn(np.frombuffer(tile.as_buffer()).reshape(-1, dimension))
                    )
                    total = partial_sum if total is None else total + partial_sum
            if total is not None:
                yield pa.record_batch({"cell": np.arange(len(total)), "part": total})

        partial_sums = self._tiles.mapInArrow(sum_partition, "cell long, part double")
        sums = (
            partial_sums.groupBy("cell")
            .agg(F.sum("part").alias("sum"))
            .toArrow()
            .sort_by("cell")
        )
        return sums["sum"].to_numpy() / self.rows
