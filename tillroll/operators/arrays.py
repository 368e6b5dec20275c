"""Moves Arrow columns into NumPy and back, for work that is done inside one task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix with one row each."""
    values = np.asarray(pc.list_flatten(vectors))
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))


def to_list_array(values: np.ndarray, owners: np.ndarray, n_lists: int) -> pa.ListArray:
    """``n_lists`` lists, where ``owners`` ascends and names the list of each value."""
    offsets = np.searchsorted(owners, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
