"""Dictionary encoding for groups of features that repeat together, such as the calendar features of a date.

Each row stores one code, so per-feature work runs once per distinct combination instead of once per row. The encoding
is lossless; high-cardinality features just benefit less.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class FeatureBundle(NamedTuple):
    """A lookup ``table`` of shape ``(n_features, n_combinations)``, and ``codes`` giving each row's column in it."""

    table: np.ndarray
    codes: np.ndarray


def bundled(columns: np.ndarray) -> FeatureBundle:
    """Dictionary-encode ``columns``, of shape ``(n_features, n_rows)``, as a bundle."""
    rows = np.ascontiguousarray(columns.T)
    row_bytes = pa.Array.from_buffers(
        pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows)]
    )
    encoded = row_bytes.dictionary_encode()
    n_distinct = len(encoded.dictionary)
    table = np.frombuffer(
        encoded.dictionary.buffers()[1], rows.dtype, n_distinct * len(columns)
    ).reshape(n_distinct, -1)
    return FeatureBundle(
        table.T.copy(),
        encoded.indices.to_numpy().astype(np.min_scalar_type(n_distinct)),
    )


def bundle_features_with_limit(
    columns: np.ndarray, max_combinations: int
) -> list[FeatureBundle]:
    """Like ``bundled``, but recursively halve any multi-feature bundle that exceeds ``max_combinations``."""
    combined = bundled(columns)
    if combined.table.shape[1] <= max_combinations or len(columns) == 1:
        return [combined]
    return [
        bundle
        for half in np.array_split(columns, 2)
        for bundle in bundle_features_with_limit(half, max_combinations)
    ]


def unbundled(
    bundles: Sequence[FeatureBundle], rows: slice | np.ndarray = slice(None)
) -> np.ndarray:
    """Decode the selected ``rows`` into an array of shape ``(n_features, n_rows)``."""
    return np.vstack([table.take(codes[rows], axis=1) for table, codes in bundles])
