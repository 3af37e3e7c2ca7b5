"""Load the training tables as NumPy arrays, independently of the code under test."""

import duckdb
import numpy as np
import pyarrow.parquet as pq

from flintwork.plans.features_sql import LIBSVM_SCAN
from tests.support import read_stored_rows


def load_libsvm_matrix(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense feature matrix and labels of the valid LIBSVM lines, in ascending line ID order."""
    with duckdb.connect() as conn:
        conn.register("libsvm_lines", pq.read_table(f"{data_dir}/libsvm_lines.parquet"))
        entries = conn.sql(LIBSVM_SCAN).fetchall()
    row_index_by_id = {
        line_id: index
        for index, line_id in enumerate(sorted({entry[0] for entry in entries}))
    }
    features = np.zeros((len(row_index_by_id), entries[0][-1]))
    labels = np.zeros(len(row_index_by_id))
    for line_id, feature_index, label, value, _ in entries:
        labels[row_index_by_id[line_id]] = label
        if feature_index is not None:
            features[row_index_by_id[line_id], feature_index] = value
    return features, labels


def load_point_matrix(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the points with finite features and their labels (NaN if missing), in ascending row ID order."""
    rows = sorted(
        read_stored_rows(
            data_dir, "feature_rows", "row_id", "feature1", "feature2", "label"
        )
    )
    matrix = np.array([row[1:] for row in rows], dtype=float)
    matrix = matrix[np.isfinite(matrix[:, :2]).all(axis=1)]
    return matrix[:, :2], matrix[:, 2]
