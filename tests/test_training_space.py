"""Model training must not keep uncompressed copies of the training data on disk."""

import numpy as np
import pytest

from panelcast.functions.arrays import compress_columns, decompress_columns


def test_column_compression_is_lossless():
    columns = np.array([[0.0, -0.0], [np.nan, np.inf], [1 / 3, -5e-324]]).T
    assert decompress_columns(compress_columns(columns)).tobytes() == columns.tobytes()
