"""Embedding columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Vectors that have a direction: no part missing or infinite, not all zero.
HAS_DIRECTION = (
    "embedding is not null and exists(embedding, x -> x <> 0) and "
    "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of doubles per vector of a list column; all are equally long."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
