"""Check that rank correlations match pandas with both the broadcast and the shuffle ranking strategy."""

import numpy as np
import pandas as pd
import pytest

from chronopanel.operators.correlation import MAX_BROADCAST_RANKS, correlate_pairs
from chronopanel.session import create_small_dataframe


@pytest.mark.parametrize("max_broadcast_ranks", [0, MAX_BROADCAST_RANKS])
def test_broadcast_and_shuffle_ranking_give_pairwise_complete_correlations(
    spark, max_broadcast_ranks
):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(2000, 3)).cumsum(axis=1).round(1)
    for fraction, special_value in (
        (0.3, 0.0),
        (0.1, -0.0),
        (0.2, np.nan),
        (0.02, np.inf),
    ):
        values[rng.random(values.shape) < fraction] = special_value
    df = create_small_dataframe(spark, values.tolist(), "a double, b double, c double")
    correlations_df = correlate_pairs(df, ["c", "a", "b"], 50, max_broadcast_ranks)
    plan = correlations_df._jdf.queryExecution().executedPlan().toString()
    rows = correlations_df.collect()
    assert ("hashpartitioning(_row" in plan) == (max_broadcast_ranks == 0) and len(
        rows
    ) == 3
    pdf = pd.DataFrame(values, columns=list("abc")).replace(np.inf, np.nan)
    for a, b, *actual in rows:
        pair = pdf[[a, b]].dropna()
        assert actual == pytest.approx(
            [len(pair), pair.corr().iloc[0, 1], pair.rank().corr().iloc[0, 1]]
        )
