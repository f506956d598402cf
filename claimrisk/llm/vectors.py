"""Helpers for preparing embeddings for vector search and validating the resulting scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimrisk.functions.sql import assign, double, named_columns
from claimrisk.llm.arrays import RaggedArray
from claimrisk.llm.residues import SCORE_LIMIT

# Bounds are widened by this fraction of the vector norm, which far exceeds the rounding error of a distance.
TOLERANCE = 1e-6


def quantize_embeddings(vectors: DataFrame, scale: int) -> DataFrame:
    """Replace each component ``x`` of ``embedding`` with ``floor(scale * x)``.

    The results remain doubles, which represent them exactly even where a long would overflow.
    """
    scaled = f"{scale} * double(_x)"
    component = (
        f"if(abs({scaled}) < {double(2**53)}, double(floor({scaled})), {scaled})"
    )
    return assign(vectors, embedding=f"transform(embedding, _x -> {component})")


def select_valid_vectors(vectors: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``(id, vector, *extra_cols)``, dropping rows with a null in these columns or a non-finite component."""
    # Use explode: a filter would be pushed below the expression that computes the embedding and evaluate it twice.
    finite_vector = "explode(filter(array(cast(embedding AS array<double>)), _v -> forall(_v, _x -> abs(_x) < double('inf'))))"
    return vectors.select(
        *named_columns(id="bigint(vec_id)", vector=finite_vector), *extra_cols
    ).dropna()


def to_padded_matrices(*columns: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each vector column to a matrix, zero-padding all of them to the same width."""
    arrays = [
        RaggedArray.from_arrow(pa.chunked_array(column).combine_chunks())
        for column in columns
    ]
    width = max(array.lengths.max(initial=0) for array in arrays)
    padded = [np.zeros((len(array.lengths), width)) for array in arrays]
    for matrix, array in zip(padded, arrays):
        matrix[np.arange(width) < array.lengths[:, None]] = array.values
    return padded


def to_vector_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, even if its square would overflow or underflow a double."""
    max_abs = np.abs(matrix).max(axis=1, initial=np.finfo(float).tiny)
    return np.linalg.norm(matrix / max_abs[:, None], axis=1) * max_abs


def checked_score(score: str) -> str:
    """An exact score that is about to be returned, or an error if it is too large for a long."""
    return f"if(abs({score}) < {SCORE_LIMIT}L, {score}, raise_error('a returned score is too large for a long'))"
