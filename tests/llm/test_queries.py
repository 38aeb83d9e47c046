"""Test that queries with a SQL equivalent return the same rows as the SQL version."""

import runpy
import sys

import pytest

from chronopanel.llm import queries, queries_sql
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "exact_copy_groups", "near_copy_components"]
)
def test_query_matches_sql_reference(spark, small_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, small_dir),
        run_sql(getattr(queries_sql, name.upper()), small_dir),
    )


def test_cli_passes_options_and_writes_result(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        sys, "argv", ["llm", "token_counts", tiny_dir, str(tmp_path), "--limit", "100"]
    )
    runpy.run_module("chronopanel.llm", run_name="__main__")
    counts = spark.read.parquet(f"{tmp_path}/results/token_counts").collect()
    assert counts and all(row.over_limit == (row.n_tokens > 100) for row in counts)
