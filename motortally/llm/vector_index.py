"""An inverted file (IVF) vector index with k-means cells and one-bit quantized residuals.

Only the centroids are fitted on a sample. All valid rows are encoded in one pass without a shuffle.
Each vector is stored alongside its code so that a search can rerank without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StructType

from motortally.llm.batches import to_binary_array
from motortally.llm.bit_codes import encode, random_rotation
from motortally.session import materialize

ROWS_PER_CELL = 16_384
# Training sample size: rows per centroid, and the cap on the total number of vector components.
# Each vector counts as at least 64 components, so there are at most 2,048 centroids.
SAMPLE_ROWS_PER_CELL, SAMPLE_VALUES = 64, 1 << 23
# Limits the rotation matrix, which is sent to every task, to 128 MB.
MAX_DIMENSION = 4096

_KMEANS_ITERATIONS = 10
_BATCH_ROWS = 2048
# A difference below this fraction of its operands is unreliable due to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6
_ENCODED_SCHEMA = "cell INT, code BINARY, radius DOUBLE, alignment FLOAT"


class Quantizer(NamedTuple):
    centres: np.ndarray
    rotation: np.ndarray

    @property
    def dimension(self) -> int:
        return len(self.rotation)

    def squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the squared distance from each vector to each centroid with one matrix product.

        Inputs are centred on the median centroid. Pairs that are close together but far from the
        median lose precision to cancellation, so their distances are recomputed directly.
        """
        origin = np.median(self.centres, axis=0)
        centred_vectors = vectors - origin
        centroids = self.centres - origin
        sq_norm_sums = np.square(centred_vectors).sum(axis=1)[:, None] + np.square(
            centroids
        ).sum(axis=1)
        sq_distances = sq_norm_sums - 2 * centred_vectors @ centroids.T
        is_imprecise = sq_distances < _CANCELLATION_TOLERANCE * sq_norm_sums
        for cell in np.flatnonzero(is_imprecise.any(axis=0)):
            mask = is_imprecise[:, cell]
            sq_distances[mask, cell] = np.square(
                vectors[mask] - self.centres[cell]
            ).sum(axis=1)
        return sq_distances

    def gaps(self) -> np.ndarray:
        """Return the pairwise distances between centroids."""
        return np.sqrt(self.squared_distances(self.centres))

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        chunks = np.array_split(vectors, len(vectors) // _BATCH_ROWS + 1)
        return np.concatenate(
            [self.squared_distances(chunk).argmin(axis=1) for chunk in chunks]
        )


@dataclass(frozen=True)
class VectorIndex:
    """A quantizer and its encoded vectors.

    ``rows`` has ``vec_id``, ``vector``, ``cell``, ``code``, ``radius`` and ``alignment``.
    """

    quantizer: Quantizer
    rows: DataFrame

    def extended(self, embeddings: DataFrame) -> VectorIndex:
        """Return a new index with ``embeddings`` appended, reusing the existing centroids and codes."""
        new_rows = _coded(
            filter_valid_vectors(embeddings, self.quantizer.dimension), self.quantizer
        )
        return VectorIndex(self.quantizer, self.rows.unionByName(materialize(new_rows)))


def build_index(
    embeddings: DataFrame, cell_rows: int = ROWS_PER_CELL, seed: int = 0
) -> VectorIndex:
    """Index the valid vectors of the most common dimension, preferring the larger one on a tie.

    See ``filter_valid_vectors`` for which vectors are valid. About one cell is created per
    ``cell_rows`` rows, subject to the sample size cap. Duplicate rows are each indexed, other
    columns are ignored, and empty input gives an empty index.
    """
    dimension_counts = (
        filter_valid_vectors(embeddings)
        .groupBy(F.size("vector").alias("dimension"))
        .count()
    )
    dimension, row_count = dimension_counts.orderBy(
        F.desc("count"), F.desc("dimension")
    ).first() or (1, 0)
    return build_index_for_dimension(embeddings, dimension, row_count, cell_rows, seed)


def build_index_for_dimension(
    embeddings: DataFrame,
    dimension: int,
    row_count: int,
    cell_rows: int = ROWS_PER_CELL,
    seed: int = 0,
) -> VectorIndex:
    """Index the valid vectors of the given ``dimension``; ``row_count`` is how many there are."""
    if dimension > MAX_DIMENSION:
        raise ValueError(
            f"vectors may have {MAX_DIMENSION} dimensions, not {dimension}"
        )
    vectors = filter_valid_vectors(embeddings, dimension)
    rotation = random_rotation(dimension, seed)
    centroids = np.zeros((1, dimension))
    max_cells = SAMPLE_VALUES // rotation.shape[1] // SAMPLE_ROWS_PER_CELL
    cells = min(math.ceil(row_count / cell_rows), max_cells)
    if row_count:
        sample = _sample_vectors(vectors, row_count, cells * SAMPLE_ROWS_PER_CELL, seed)
        centroids = _fit_centroids(as_matrix(sample, dimension), cells, rotation)
    quantizer = Quantizer(centroids, rotation)
    return VectorIndex(quantizer, materialize(_coded(vectors, quantizer)))


def filter_valid_vectors(
    embeddings: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with an id and a finite, non-zero ``embedding``."""
    is_float32 = (
        embeddings.select("embedding").schema[0].dataType.elementType == FloatType()
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    # Spark orders NaN above infinity, so checking the maximum catches both.
    min_value = F.array_min("vector")
    max_value = F.array_max("vector")
    is_valid = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
    )
    is_valid &= F.col("vec_id").isNotNull() & F.forall(
        "vector", lambda value: value.isNotNull()
    )
    return vectors.where(
        is_valid & (F.size("vector") == dimension) if dimension else is_valid
    )


def save_index(index: VectorIndex, path: str) -> None:
    """Write the index to a new directory.

    The quantizer is written last, so an interrupted save cannot be loaded.
    """
    spark = index.rows.sparkSession
    index.rows.write.parquet(f"{path}/rows")
    records = [
        {"part": field, "place": row_index, "values": values}
        for field, matrix in index.quantizer._asdict().items()
        for row_index, values in enumerate(matrix)
    ]
    spark.createDataFrame(pa.Table.from_pylist(records)).write.parquet(
        f"{path}/quantizer"
    )


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    records = (
        spark.read.parquet(f"{path}/quantizer").toArrow().sort_by("place").to_pandas()
    )
    matrices = [
        np.stack(records["values"][records["part"] == field])
        for field in Quantizer._fields
    ]
    return VectorIndex(Quantizer(*matrices), spark.read.parquet(f"{path}/rows"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(-1, dimension).astype(np.float64)


def _sample_vectors(
    vectors: DataFrame, row_count: int, sample_size: int, seed: int
) -> pa.ChunkedArray:
    """Sample the ``sample_size`` vectors with the smallest hashes, prefiltering to about 4x that."""
    unit_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vec_id", "vector"), 11) / 2.0**53
    )
    candidates = vectors.select("vector", unit_hash.alias("draw")).where(
        F.col("draw") < 4 * sample_size / row_count
    )
    return candidates.orderBy("draw").limit(sample_size).toArrow()["vector"]


def _fit_centroids(sample: np.ndarray, cells: int, rotation: np.ndarray) -> np.ndarray:
    """Run Lloyd's k-means, dropping empty clusters such as those caused by duplicate vectors."""
    if not len(sample):
        return np.zeros((1, len(rotation)))
    centroids = sample[:cells]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = Quantizer(centroids, rotation).cells_of(sample)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, sample)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _coded(vectors: DataFrame, quantizer: Quantizer) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _BATCH_ROWS):
                yield _encode_batch(batch.slice(offset, _BATCH_ROWS), quantizer)

    return vectors.mapInArrow(
        encode_partition,
        StructType([*vectors.schema, *StructType.fromDDL(_ENCODED_SCHEMA)]),
    )


def _encode_batch(batch: pa.RecordBatch, quantizer: Quantizer) -> pa.RecordBatch:
    vectors = as_matrix(batch["vector"], quantizer.dimension)
    cells = quantizer.cells_of(vectors)
    codes, radius, alignment = encode(
        vectors - quantizer.centres[cells], quantizer.rotation
    )
    encoded_cols = {
        "cell": cells.astype(np.int32),
        "code": to_binary_array(
            codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        ),
        "radius": radius,
        "alignment": alignment.astype(np.float32),
    }
    return pa.record_batch(
        {**dict(zip(batch.schema.names, batch.columns)), **encoded_cols}
    )
