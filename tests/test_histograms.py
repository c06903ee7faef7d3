"""Tests that histogram aggregation stays on NumPy's fast path for blocks deserialized on an executor."""

import pickle
from unittest.mock import patch

import numpy as np

from lendspark.operators.boosting import Block


def test_unpickled_block_histogram_uses_builtin_numpy_dtype():
    block = pickle.loads(
        pickle.dumps(
            Block(np.array([[0, 1, 1]], np.uint8), np.array([1 + 2j, 3 + 4j, 5 - 6j]))
        )
    )
    with patch.object(np, "add", wraps=np.add) as add_spy:
        assert block.histogram([], 2).tolist() == [[[1, 8], [2, -2]]]
    assert add_spy.at.call_args.args[2].dtype is np.dtype(complex)
