"""Check that every query has a scalable physical plan and returns results independent of session settings."""

import inspect
import re

import pytest

from chronopanel.cli import COMMANDS
from chronopanel.plans import preparation, readings, readings_sql
from chronopanel.session import setting
from chronopanel.sources import tables
from tests.awkward_network import write_rows
from tests.comparison import assert_same_rows, run_sql

TABLE_QUERIES = {
    name: query
    for name, query in COMMANDS.items()
    if "data_dir" in inspect.signature(query).parameters
}
READ_ONLY_QUERY_NAMES = [
    name
    for name, query in TABLE_QUERIES.items()
    if "output_dir" not in inspect.signature(query).parameters
]


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in vars(tables).values():
        if isinstance(table, tables.Table):
            write_rows(data_dir / f"{table.name}.parquet", table, [])
    return str(data_dir)


@pytest.mark.parametrize("name", READ_ONLY_QUERY_NAMES)
def test_plan_avoids_cross_joins_python_udfs_and_single_partitions(
    spark, tiny_dir, capsys, name
):
    plan = get_query_plan(COMMANDS[name](spark, tiny_dir), capsys)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    # Scalar subqueries inherently end in a single partition, so only the main plan is checked.
    assert "SinglePartition" not in plan.partition("===== Subqueries")[0]


def test_scans_prune_columns_and_push_down_filters(spark, tiny_dir, capsys):
    plan = get_query_plan(preparation.smoothed_daily_level(spark, tiny_dir), capsys)
    assert (
        "ReadSchema: struct<site_id:bigint,obs_year:int,obs_month:int,obs_day:int,pm_centre:double>"
        in plan
    )
    assert len(re.findall(r"\) Exchange", plan)) == 2
    assert "GreaterThanOrEqual(obs_year,2013)" in get_query_plan(
        readings.complete_readings_extract(spark, tiny_dir), capsys
    )


@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_queries_handle_empty_tables(spark, empty_dir, name):
    fixed_row_counts = {
        "column_profile": 11,
        "correlation_matrix": 45,
        "weather_importance": 5,
        "typed_table_profile": 13,
    }
    assert len(COMMANDS[name](spark, empty_dir).collect()) == fixed_row_counts.get(
        name, 0
    )


@pytest.mark.parametrize("name", ["readings_long_form", "calendar_features"])
def test_results_are_independent_of_session_time_zone(spark, awkward_dir, name):
    # Samoa skipped 30 December 2011 altogether.
    with setting(spark, "spark.sql.session.timeZone", "Pacific/Apia"):
        assert_same_rows(
            COMMANDS[name](spark, awkward_dir),
            run_sql(getattr(readings_sql, name.upper()), awkward_dir),
        )
