"""Test that every block receives the corpus-wide totals for its keys, regardless of the number of shuffle stages."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from chronopanel.llm import corpus_counts
from chronopanel.session import create_small_dataframe


@pytest.mark.parametrize(("n_blocks", "fan_out"), [(1, 2), (30, 256), (30, 6), (30, 4)])
def test_totals_are_independent_of_block_count_and_fan_out(spark, n_blocks, fan_out):
    rng = random.Random(0)
    keys = [0, 2**62 - 1, *(rng.getrandbits(62) for _ in range(300))]
    rows = [(rng.randrange(40), rng.choice(keys)) for _ in range(3000)]

    def count_keys(block):
        distinct_keys, counts = np.unique(block["key"].to_numpy(), return_counts=True)
        return np.stack([distinct_keys, counts, counts << 40])

    def attach_totals(block, totals):
        return pa.table(
            {
                "key": np.unique(block["key"].to_numpy()),
                "small": totals[0],
                "large": totals[1],
            }
        )

    docs = create_small_dataframe(spark, rows, "doc_id bigint, key bigint")
    schema = "key bigint, small bigint, large bigint"
    result_df = corpus_counts.map_with_corpus_counts(
        docs, n_blocks, 62, [count_keys], attach_totals, schema, fan_out
    )
    assert set(result_df.collect()) == {
        (key, n, n << 40) for key, n in Counter(key for _, key in rows).items()
    }


@pytest.mark.parametrize(
    ("n_places", "n_steps"), [(1, 1), (256, 1), (257, 2), (65_536, 2), (1_250_000, 3)]
)
def test_strides_respect_max_fan_out(n_places, n_steps):
    strides = corpus_counts.strides(n_places, 256)
    assert (len(strides), strides[-1]) == (n_steps + 1, 1) and strides[0] >= n_places
    assert all(
        stride % next_stride == 0 and stride <= 256 * next_stride
        for stride, next_stride in pairwise(strides)
    )
