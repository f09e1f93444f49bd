"""Conversion of Arrow batches of profiles to dense NumPy matrices."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_dense_matrix(profiles: pa.MapArray, variables: Sequence[str]) -> np.ndarray:
    """Build a matrix with a row per profile and a column per variable; missing values are NaN."""
    offsets = profiles.offsets.to_numpy()
    entry_slice = slice(offsets[0], offsets[-1])
    row_indices = np.repeat(np.arange(len(profiles)), np.diff(offsets))
    names = pa.array(variables, profiles.type.key_type)
    col_indices = (
        pc.index_in(profiles.keys[entry_slice], names).fill_null(-1).to_numpy()
    )
    values = profiles.items[entry_slice].to_numpy(zero_copy_only=False)
    is_selected = col_indices >= 0
    matrix = np.full((len(profiles), len(variables)), np.nan)
    matrix[row_indices[is_selected], col_indices[is_selected]] = values[is_selected]
    return matrix
