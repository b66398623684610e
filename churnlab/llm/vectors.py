"""Normalization, quantization and bucketing of vectors of any dimension for cosine similarity."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    rint,
    size,
    transform,
    try_divide,
    zip_with,
)

from churnlab.llm.tasks import to_contiguous_array

# Larger cell counts use the Cartesian product of several partitions of the unit sphere.
MAX_DIRECTIONS = 256


def scale_by_max_abs(vector_col: str) -> Column:
    """Divide a vector by its maximum absolute component, in double precision."""
    max_abs = array_max(
        transform(vector_col, lambda value: F.abs(value.cast("double")))
    )
    return zip_with(vector_col, array_repeat(max_abs, size(vector_col)), try_divide)


def quantize_vector(vector_col: str) -> Column:
    """Quantize a vector to int8, approximately preserving its direction."""
    return transform(
        scale_by_max_abs(vector_col), lambda value: rint(127 * value).cast("tinyint")
    )


def quantization_errors(quantized: pa.Array) -> np.ndarray:
    """Return an upper bound on the angular error of each int8-quantized vector.

    All vectors must have the same dimension. Rounding changes each component by at most 0.5.
    """
    matrix = (
        quantized.flatten().to_numpy().reshape(len(quantized), -1).astype(np.float64)
    )
    sines = np.sqrt(matrix.shape[1] / np.einsum("ij,ij->i", matrix, matrix)) / 2
    return np.arcsin(np.minimum(sines, 1))


def cosine_margin(angle: np.ndarray, threshold: float) -> np.ndarray:
    """Bound how far a cosine can move from ``threshold`` when its angle changes by ``angle``."""
    return angle * math.sqrt(max(1 - threshold**2, 0)) + angle**2 / 2


def l2_normalise(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale vectors to unit L2 norm in double precision.

    Requires one or more finite, non-zero vectors of the same dimension.
    """
    matrix = (
        to_contiguous_array(vectors)
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
        .astype(np.float64)
    )
    # Divide by the maximum absolute component first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and L2-normalized vectors for each distinct dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, l2_normalise(vectors.take(indices))


def assign_projection_cells(
    vectors: np.ndarray, n_cells: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each unit vector to one of about ``n_cells`` cells by its nearest random direction.

    These cells are rounder than those formed by hyperplanes, so they separate fewer near neighbors
    (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, NIPS 2015).
    """
    n_projections = math.ceil(math.log(n_cells, MAX_DIRECTIONS))
    cell_ids = np.zeros(len(vectors), np.int64)
    for _ in range(n_projections):
        n_directions = math.ceil(n_cells ** (1 / n_projections))
        directions = rng.standard_normal((vectors.shape[1], n_directions))
        nearest = (vectors @ (directions / np.linalg.norm(directions, axis=0))).argmax(
            axis=1
        )
        cell_ids = cell_ids * n_directions + nearest
    return cell_ids
