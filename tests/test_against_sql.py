"""Tests that every query expressible in SQL returns the same rows as its DuckDB reference query."""

import importlib
import pkgutil
from itertools import chain

import pytest

from chronopanel import jobs, plans, streaming
from tests.comparison import assert_same_rows, run_sql


def get_sql_query_pairs():
    """Yield a pytest param pairing each SQL constant in a module `x_sql` with the same-named function in `x`."""
    package_modules = (
        pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for package in (jobs, plans, streaming)
    )
    for module_info in chain.from_iterable(package_modules):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            ".series_sql"
        ):
            query_module = importlib.import_module(
                module_info.name.removesuffix("_sql")
            )
            for name, sql in vars(importlib.import_module(module_info.name)).items():
                query = getattr(query_module, name.lower(), None)
                if (
                    name.isupper()
                    and getattr(query, "__module__", None) == query_module.__name__
                ):
                    yield pytest.param(query, sql, id=query.__name__)


@pytest.mark.parametrize(("query", "sql"), list(get_sql_query_pairs()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)
