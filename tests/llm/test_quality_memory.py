"""Test peak worker memory usage when fitting the quality classifier."""

import tracemalloc

import numpy as np
import pyarrow as pa

from chronopanel.llm import arrays, quality


def test_fit_peak_memory_is_below_twice_the_input_size():
    n_rows = 12_000
    words_per_row = 400
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=n_rows, dtype=np.int32)
    words = (
        50 * np.arange(words_per_row) + rng.integers(50, size=(n_rows, words_per_row))
    ).astype(np.int32)
    words[:, 0] = labels
    examples = pa.table(
        {
            "doc_id": np.arange(n_rows),
            "criterion": ["quality"] * n_rows,
            "pupil": pa.nulls(n_rows, pa.string()),
            "label": labels,
            "content": arrays.to_list_array(
                words.ravel(), words_per_row * np.arange(n_rows + 1)
            ),
            "page": arrays.to_list_array(labels, np.arange(n_rows + 1)),
            "draw": rng.permutation(n_rows),
        }
    )
    tracemalloc.start()
    try:
        models = quality._fit_criterion(examples)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [set(features[:2]) for features in models["features"].to_pylist()] == [
        {0, 1},
        {0, 1},
    ]
    assert peak_bytes < 2 * words.nbytes
