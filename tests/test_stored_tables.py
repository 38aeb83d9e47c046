"""Tests for bucketed panels, append-once tables, typed profiles and the default checkpoint directory."""

import math
import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from chronopanel import DAY
from chronopanel.jobs import reports, table_profiles
from chronopanel.operators.typed_profile import typed_profile
from chronopanel.session import setting, create_small_dataframe
from chronopanel.sources.append_once import AppendOnceTable
from chronopanel.sources.storage import get_default_checkpoint_dir, write_tables
from tests import awkward_network as network
from tests import textbook
from tests.comparison import to_pandas_groups, collect_by_key
from tests.test_plans import get_query_plan


def test_new_session_reports_on_stored_panel_without_shuffle(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    output_dir, plans = f"{tmp_path}/it's stored", {}
    series = to_pandas_groups(
        reports.series_panel(spark, awkward_dir, output_dir), "site_id", "obs_date"
    )

    def capture_plans_and_write(path, tables):
        plans.update({name: get_query_plan(df, capsys) for name, df in tables.items()})
        return write_tables(path, tables)

    monkeypatch.setattr(reports, "write_tables", capture_plans_and_write)
    actual = collect_by_key(
        reports.panel_reports(spark.newSession(), "no readings here", output_dir),
        "site_id",
    )
    assert (
        len(plans) == 7
        and [name for name, plan in plans.items() if re.search(r"\) Exchange", plan)]
        == []
    )
    assert (
        actual.keys() == series.keys()
        and not spark.sql("SHOW TABLES").where("NOT isTemporary").collect()
    )
    row = actual[network.ORDINARY]
    values = series[network.ORDINARY].pm_centre.to_numpy()
    assert_allclose(row.acf, textbook.acf(values, 110)[1:], atol=1e-9)
    assert_allclose([row.adf_lag, row.adf_statistic], textbook.adf_by_aic(values)[:2])


def test_append_once_table_deduplicates_and_reads_only_affected_partitions(
    spark, tmp_path, capsys
):
    def create_batch(*days):
        return create_small_dataframe(
            spark,
            [(day, datetime(2015, 1, day, 23)) for day in days],
            "id bigint, at timestamp_ntz",
        )

    table = AppendOnceTable(
        spark, str(tmp_path / "table"), create_batch().schema, "id", "at", DAY
    )
    table.apply("0", create_batch(1, 2))
    (unaffected_file,) = tmp_path.glob(
        f"table/period={(date(2015, 1, 1) - date(1970, 1, 1)).days}/*/part-*"
    )
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_bytes(b"made unreadable for the test")
    for _ in range(2):
        table.apply("1", create_batch(2, 3))
    unaffected_file.write_bytes(original_bytes)
    assert sorted(row.id for row in table.read().collect()) == [1, 2, 3]
    assert "Exchange" not in get_query_plan(table.read(), capsys)


def test_profile_preserves_sort_order_and_precision_of_each_type(spark, tmp_path):
    columns = {
        "big.id": [2**53 + 1, 2**53, -(2**63), 9, 9],
        "the `text`": ["\U0001f600", "￮", "", "a ", "a "],
        "n": [-0.0, 0.0, math.nan, -math.inf, -math.inf],
        "time": [
            datetime(2011, 12, 30, 1, 2, 3, 400),
            None,
            None,
            *[datetime(1999, 1, 1)] * 2,
        ],
        "price": list(map(Decimal, ["10.00", "9.50", "9.50", "-1.25", "-1.25"])),
        "nothing": pa.nulls(5, pa.date32()),
    }
    pq.write_table(pa.table(columns), tmp_path / "odd.parquet")
    with setting(spark, "spark.sql.session.timeZone", "Pacific/Apia"):
        profile_df = table_profiles.profile_table(
            spark, f"{tmp_path}/odd.parquet", str(tmp_path), places=3
        )
    rankings = to_pandas_groups(profile_df, ["column_name", "list_name"], "place")
    assert list(rankings["big.id", "largest"].value_text) == [
        "9007199254740993",
        "9007199254740992",
        "9",
    ]
    assert list(rankings["the `text`", "frequent"].value_text) == ["a ", "", "￮"]
    assert list(rankings["time", "largest"].value_text) == [
        "2011-12-30 01:02:03.000400",
        "1999-01-01 00:00:00.000000",
    ]
    assert list(rankings["price", "smallest"].value_text) == ["-1.25", "9.50", "10.00"]
    count_cols = ["n", "n_missing", "n_distinct", "n_rows"]
    assert rankings["n", "smallest"][[*count_cols, "value_number"]].values.tolist() == [
        [2, 3, 1, 2, 0]
    ]
    assert rankings["nothing", "none"][[*count_cols, "place"]].values.tolist() == [
        [0, 5, 0, 0, 0]
    ]
    assert spark.read.parquet(f"{tmp_path}/profiles/odd/rows").collect() == [
        ("odd", 5, 1)
    ]


def test_typed_profile_uses_partial_top_k_and_rejects_nested_columns(spark, capsys):
    assert (
        len(
            re.findall(
                r"row_number\(\), 10, Partial",
                get_query_plan(typed_profile(spark.range(50)), capsys),
            )
        )
        == 3
    )
    with pytest.raises(ValueError, match="flatten or drop ids"):
        typed_profile(spark.range(1).selectExpr("array(id) AS ids"))


def test_default_checkpoint_dir_is_never_local_on_a_cluster(monkeypatch):
    monkeypatch.setenv("CHRONOPANEL_SCRATCH_DIR", "/scratch")
    assert get_default_checkpoint_dir("local[2]", "file:/warehouse") == "/scratch"
    assert (
        get_default_checkpoint_dir("yarn", "hdfs://name/warehouse")
        == "hdfs://name/warehouse/checkpoints"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_default_checkpoint_dir("yarn", "file:/warehouse")
