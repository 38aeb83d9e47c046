"""Tests for job outputs, input validation, idempotent reruns and recovery from interruptions."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chronopanel import cli
from chronopanel.jobs import (
    backtests,
    exports,
    forecasts,
    ingest,
    ingest_sql,
    reports,
    stores,
    stores_sql,
)
from chronopanel.models.validation import FunctionForecaster
from chronopanel.plans import features
from chronopanel.sources import upsert
from chronopanel.sources.delimited import read_csv, write_csv
from chronopanel.sources.deliveries import InputChangedError
from chronopanel.sources.fold_store import read_folds, overwrite_folds
from chronopanel.sources.tables import (
    DAILY_READINGS,
    HOURLY_READINGS,
    SchemaMismatchError,
)
from chronopanel.sources.uploads import UPLOAD_FIELDS
from tests import awkward_network as network
from tests.comparison import assert_same_rows, collect_by_key, run_sql


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def list_tables(directory: Path) -> set[str]:
    return {table.name for table in directory.iterdir() if list_part_files(table)}


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    rows = [
        (1, ' a;"b" ', math.nan, datetime(2015, 3, 29, 2, 30, 0, 123456)),
        (2, "", math.inf, None),
        (3, None, -math.inf, None),
        (4, "é", 0.1 + 0.2, None),
        (5, "\\", None, None),
    ]
    schema = "id int, text string, x double, at timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, str(tmp_path), separator=";")
    assert_same_rows(
        read_csv(spark, str(tmp_path), schema, separator=";"), df.replace("", None)
    )


def test_read_csv_infers_types_without_schema(spark, tmp_path):
    (tmp_path / "counts.csv").write_text('"","x"\n"1820-12-31",269\n"1821-12-31",\n')
    counts_df = read_csv(spark, str(tmp_path))
    assert counts_df.dtypes == [("_c0", "date"), ("x", "int")]
    assert [tuple(row) for row in counts_df.collect()] == [
        (date(1820, 12, 31), 269),
        (date(1821, 12, 31), None),
    ]


def test_schema_mismatch_raises(spark, tiny_dir, tmp_path):
    invalid_df = (
        DAILY_READINGS.read(spark, tiny_dir)
        .drop("humidity")
        .withColumn("season", F.lit("spring"))
    )
    invalid_df.write.parquet(DAILY_READINGS.path(str(tmp_path)))
    expected_message = (
        "season should be int but is string; humidity should be double but is absent"
    )
    with pytest.raises(SchemaMismatchError, match=expected_message):
        exports.daily_modelling_table(spark, str(tmp_path))


def test_daily_file_ingest_is_idempotent(spark, tmp_path):
    def upload(site: int, *lines: str) -> None:
        (tmp_path / f"files/site_id={site}").mkdir(parents=True, exist_ok=True)
        (tmp_path / f"files/site_id={site}/january.csv").write_text("\r\n".join(lines))

    def run_ingest() -> tuple[list, list]:
        ingest.daily_file_ingest(
            spark, "unused", str(tmp_path), files_dir=str(tmp_path / "files")
        )
        loaded_df = spark.read.parquet(str(tmp_path / "daily_lines")).select(
            "site_id", "pm_centre"
        )
        rejected_df = spark.read.parquet(str(tmp_path / "daily_quarantine")).select(
            "line_no", "line_text", "reason"
        )
        return sorted(map(tuple, loaded_df.collect())), sorted(
            map(tuple, rejected_df.collect())
        )

    # Synthetic input lines, some of them deliberately malformed.
    header = ";".join(UPLOAD_FIELDS)
    first = "2015-01-01;4;;;;10;;;;;;"
    second = "2015-01-02;4;;;;20;;;;;;"
    malformed = (2, "broken\r", "bad_shape")
    bad_header = header.replace("pm_east;pm_centre", "pm_centre;pm_east")
    upload(1, f"\ufeff{header}", "broken", first)
    assert run_ingest() == run_ingest() == ([(1, 10.0)], [malformed])
    upload(1, header, "broken", first, second, "")
    upload(2, bad_header, first)
    rejected = [
        (1, f"{bad_header}\r", "bad_header"),
        (2, first, "bad_header"),
        malformed,
    ]
    assert run_ingest() == ([(1, 10.0), (1, 20.0)], rejected)
    upload(2, header, first)
    assert run_ingest() == ([(1, 10.0), (1, 20.0), (2, 10.0)], rejected)


@pytest.mark.parametrize(
    ("job", "sql", "tables"),
    [
        (ingest.hourly_file_ingest, ingest_sql.HOURLY_FILE_INGEST, ["hourly_readings"]),
        (
            stores.incremental_monthly_rollup,
            stores_sql.INCREMENTAL_MONTHLY_ROLLUP,
            ["hourly_readings"],
        ),
        (
            stores.daily_upload_merge,
            stores_sql.DAILY_UPLOAD_MERGE,
            ["daily_readings", "upload_lines"],
        ),
    ],
    ids=["hourly files", "monthly rollup", "upload merge"],
)
def test_rerun_ingests_new_files_and_rejects_modified_files(
    spark, awkward_dir, tmp_path, job, sql, tables
):
    def write_batch(offset: int, name: str) -> None:
        for table in tables:
            (tmp_path / f"in put/{table}.parquet").mkdir(parents=True, exist_ok=True)
            rows = pq.read_table(f"{awkward_dir}/{table}.parquet")[offset::2]
            pq.write_table(rows, tmp_path / f"in put/{table}.parquet/{name}.parquet")

    def run_job():
        return job(spark, str(tmp_path / "in put"), str(tmp_path / "output"))

    write_batch(0, "a")
    run_job()
    write_batch(1, "b")
    result_df = run_job().drop("last_load")
    assert_same_rows(result_df, run_sql(sql, awkward_dir).select(result_df.columns))
    write_batch(1, "a")
    with pytest.raises(InputChangedError, match="a.parquet"):
        run_job()


def test_hourly_file_ingest_is_idempotent_and_partitions_by_year(
    spark, tiny_dir, tmp_path
):
    first_result = ingest.hourly_file_ingest(spark, tiny_dir, str(tmp_path)).toArrow()
    assert_same_rows(
        ingest.hourly_file_ingest(spark, tiny_dir, str(tmp_path)), first_result
    )
    assert list_tables(tmp_path / "hourly") == {"outcome=loaded", "outcome=quarantined"}
    assert list_tables(tmp_path / "hourly/outcome=loaded") == {
        f"year={year}" for year in range(2010, 2016)
    }


def test_hourly_file_with_mismatched_header_fails_until_corrected(spark, tmp_path):
    header = ",".join(HOURLY_READINGS.schema.names)
    line = "1,2,3,2015,1,1,0,4" + ",1.5" * 11 + ",2015-01-01T01:00:00"
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.csv").write_text(
        f"{header.replace('pm_park,pm_south', 'pm_south,pm_park')}\n{line}\n"
    )
    with pytest.raises(StreamingQueryException, match="a.csv"):
        ingest.load_hourly_files(spark, str(tmp_path / "files"), str(tmp_path))
    (tmp_path / "files/a.csv").write_text(f"{header}\n{line}\n")
    assert ingest.load_hourly_files(
        spark, str(tmp_path / "files"), str(tmp_path)
    ).first()[:3] == (2, "ok", 1)


def test_modelling_table_is_exported_with_report(
    spark, tiny_dir, awkward_dir, tmp_path
):
    exports.daily_modelling_table(spark, tiny_dir, str(tmp_path))
    df = exports.daily_modelling_table(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "daily_modelling_table"), df.schema.toDDL()), df
    )
    report = collect_by_key(
        read_csv(spark, str(tmp_path / "daily_modelling_table_report")), "measure"
    )["pm_centre"]
    observed = run_sql(
        "SELECT DISTINCT site_id, obs_date FROM daily_readings WHERE isfinite(pm_centre)",
        awkward_dir,
    )
    assert (
        report.n_rows - report.n_interpolated - report.n_missing
        == observed.drop_null().num_rows
    )
    assert report.n_missing == df.where("pm_centre IS NULL").count() > 0


def test_rollup_is_profiled_before_and_after_imputation(spark, tiny_dir, tmp_path):
    rollup_df = exports.weekly_rollup_export(
        spark, tiny_dir, str(tmp_path), by_iso_year=True
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path / "weekly_rollup"), rollup_df.schema.toDDL()),
        rollup_df,
    )
    assert rollup_df.agg(F.min("obs_year")).first()[0] == 2009
    before, after = (
        collect_by_key(
            read_csv(spark, str(tmp_path / f"weekly_rollup_profile_{stage}_filling")),
            "measure",
        )["pm_park"]
        for stage in ("before", "after")
    )
    assert before.n_unusable > 0 and (after.n_unusable, after.n_zero) == (
        0,
        before.n_zero + before.n_unusable,
    )


@pytest.mark.parametrize(
    ("job", "folder", "tables"),
    [
        (exports.normalized_holdout, "", "normalized_holdout holdout_periods"),
        (
            reports.exploration_report,
            "exploration",
            "description missing_counts histograms box_plots monthly_bands decompositions periodograms",
        ),
        (
            reports.stationarity_review,
            "stationarity",
            "status decompositions autocorrelations unit_root",
        ),
        (reports.weekly_arma_review, "weekly_arma", "coefficients residual_tests"),
        (
            forecasts.weekly_sarima_forecast,
            "weekly_sarima",
            "history_and_forecast unit_root level_stationarity summary coefficients residual_autocorrelations",
        ),
        (
            forecasts.additive_holdout_forecast,
            "additive_holdout",
            "predictions accuracy",
        ),
        (forecasts.forecast_components, "components", "models holiday_effects"),
    ],
)
def test_job_writes_all_output_tables(
    spark, awkward_dir, tmp_path, job, folder, tables
):
    job(spark, awkward_dir, str(tmp_path))
    assert list_tables(tmp_path / folder) == set(tables.split())
    for table in tables.split() if folder else ():
        output = pq.read_table(tmp_path / folder / table)
        assert all(
            column.null_count < output.num_rows for column in output.columns
        ), table


def test_rerun_overwrites_only_the_report_for_its_measure(spark, tiny_dir, tmp_path):
    for measure in ("temperature", "pm_centre"):
        reports.series_analysis_report(spark, tiny_dir, str(tmp_path), measure=measure)
    retained, overwritten = (
        list_part_files(tmp_path / "analysis" / measure)
        for measure in ("temperature", "pm_centre")
    )
    reports.series_analysis_report(spark, tiny_dir, str(tmp_path))
    assert list_part_files(tmp_path) & (retained | overwritten) == retained
    expected_tables = {"status", "autocorrelations", "unit_root", "moving_statistics"}
    assert list_tables(tmp_path / "analysis/pm_centre/day") == expected_tables
    with pytest.raises(ValueError, match="unknown measure"):
        reports.series_analysis_report(spark, tiny_dir, measure="../elsewhere")


def test_seasonality_report_lists_skipped_series(spark, awkward_dir, tmp_path):
    reports.seasonality_report(spark, awkward_dir, str(tmp_path))
    skip_reasons = dict(
        spark.read.parquet(
            str(tmp_path / "seasonality/pm_centre/day/unfit_series")
        ).collect()
    )
    too_short = dict.fromkeys(
        [network.ONE_DAY, network.STRAIGHT, network.LATE], "too_short"
    )
    assert skip_reasons == {**too_short, network.CROSSING_ZERO: "not_positive"}


def test_holdout_model_is_configurable(spark, tiny_dir, tmp_path):
    options = {
        "order": (1, 0, 0),
        "seasonal_order": (1, 0, 0, 7),
        "trend": "ct",
        "regressors": (),
        "logged": (),
    }
    result_df = forecasts.sarimax_holdout_forecast(
        spark, tiny_dir, str(tmp_path), run_name="raw", test_days=3, **options
    )
    assert {row.step for row in result_df.collect()} == {1, 2, 3}
    assert list_tables(tmp_path / "raw") == {
        "fitted_and_forecast",
        "accuracy",
        "summary",
        "coefficients",
    }
    terms = {
        row.term
        for row in spark.read.parquet(str(tmp_path / "raw/coefficients")).collect()
    }
    assert terms == {"mean", "drift", "ar1", "seasonal_ar1", "sigma2"}


def test_overwrite_folds_preserves_other_partitions(spark, tmp_path):
    schema = "model string, cutoff_date date, site_id bigint"
    first = date(2015, 1, 1)
    second = date(2015, 1, 2)
    overwrite_folds(
        spark.createDataFrame(
            [("A", first, 1), ("A", second, 2), ("B", second, 3)], schema
        ),
        str(tmp_path),
    )
    other_files = list_part_files(tmp_path) - list_part_files(
        tmp_path / f"model=A/cutoff_date={second}"
    )
    overwrite_folds(spark.createDataFrame([("A", second, 4)], schema), str(tmp_path))
    assert len(other_files) == 2 and other_files < list_part_files(tmp_path)
    assert {
        row.site_id for row in read_folds(spark, str(tmp_path), schema).collect()
    } == {1, 3, 4}


def test_resumed_backtest_does_not_duplicate_folds(spark, tiny_dir, tmp_path):
    backtests.backtest(
        spark, tiny_dir, str(tmp_path), model="sarima", end=date(2015, 11, 20)
    )
    folds = (
        backtests.backtest(spark, tiny_dir, str(tmp_path), model="Sarima")
        .where("mae IS NOT NULL")
        .toPandas()
    )
    assert list_tables(tmp_path / "folds/model=SARIMA") == {
        f"cutoff_date={cutoff}" for cutoff in folds.test_start
    }
    assert spark.read.parquet(str(tmp_path / "folds")).count() == folds.n_test.sum()
    with pytest.raises(ValueError, match="unknown model 'crystal ball'"):
        backtests.backtest(spark, tiny_dir, model="crystal ball")


def test_named_run_uses_cli_options_and_overwrites_only_its_own_output(
    spark, tiny_dir, tmp_path
):
    def run_backtest(name: str, options: str) -> set:
        cli.main(
            [
                "backtest",
                tiny_dir,
                str(tmp_path),
                "--run-name",
                name,
                "--start",
                "2015-12-01",
                *options.split(),
            ]
        )
        schema = "model string, cutoff_date date, site_id bigint, params array<double>"
        folds_df, scores_df = (
            read_folds(spark, f"{tmp_path}/{table}", schema)
            for table in ("folds", "fold_scores")
        )
        assert (
            folds_df.subtract(scores_df).isEmpty()
            and scores_df.subtract(folds_df).isEmpty()
        )
        return {
            (row.model, row.cutoff_date.day, len(row.params or []))
            for row in scores_df.collect()
        }

    sarima_args = "--model sarima --order 1 0 0 --seasonal-order 1 0 0 7 --trend c --regressors temperature --logged"
    assert run_backtest("a/b %", sarima_args) == {("a/b %", 1, 5), ("a/b %", 16, 5)}
    run_backtest(
        "bends",
        "--model additive --changepoint-dates 2013-01-01 --change-scale 1 --regressors humidity --step 99",
    )
    assert run_backtest("a/b %", "--model sarima --step 20") == {
        ("a/b %", 1, 4),
        ("a/b %", 21, 4),
        ("bends", 1, 0),
    }
    with pytest.raises(ValueError, match="has no setting changepoints"):
        backtests.backtest(spark, tiny_dir, model="sarima", changepoints=3)


def test_outlier_date_adds_folds_but_only_one_fit(spark, tmp_path):
    days = [date(2015, 8, 1) + timedelta(i) for i in range(100)] + [
        date(2015, 11, 2) + timedelta(15 * 2435)
    ]
    rows = [
        {
            "site_id": 1,
            "obs_date": day,
            "pm_centre": 9.0 + day.day**2 % 7,
            "humidity": 50.0,
        }
        for day in days
    ]
    network.write_rows(tmp_path / "daily_readings.parquet", DAILY_READINGS, rows)

    class RowCountCheckingForecaster(FunctionForecaster):
        def predict(self, df, panel, target):
            assert sorted(
                row["count"] for row in df.groupBy(*panel.keys).count().collect()
            ) == [98, 101]
            return super().predict(df, panel, target)

    custom_models = {
        "counting": backtests.ModelSpec(
            RowCountCheckingForecaster(lambda train, future: 0.0)
        )
    }
    folds = backtests.backtest(
        spark, str(tmp_path), None, custom_models, model="counting"
    ).toPandas()
    assert (len(folds), folds.mae.count(), set(folds.n_train)) == (2436, 2, {93, 100})
    search_df = backtests.arima_order_search(spark, str(tmp_path), max_order=(1, 1, 0))
    assert [row.n_folds for row in search_df.collect()] == [2] * 4
    partitions = (
        features.walk_forward_folds(spark, str(tmp_path))
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()
    )
    assert partitions["count"].sum() == 98 + 2434 * 100 + 101 and len(partitions) > 3


def test_custom_model_receives_params_without_target_leakage(spark, tiny_dir):
    def predict_train_count(train, future, bonus):
        assert list(future.columns) == [] and train.index.max() < future.index.min()
        return train["y"].count() + bonus

    custom_models = {
        "Spy": backtests.ModelSpec(
            FunctionForecaster(predict_train_count, {"bonus": 0.5})
        )
    }
    folds_df = backtests.backtest(
        spark, tiny_dir, None, custom_models, model="sPY", step=7, horizon=3
    ).dropna(subset="mae")
    assert folds_df.count() > 0
    assert all(
        row.predictions == [row.n_train + 0.5] * row.n_test
        for row in folds_df.collect()
    )


def test_upsert_writes_only_batch_rows_until_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "FAN_IN", 2)
    update_df = spark.range(1).withColumn("n", F.lit(1).cast("bigint"))
    sum_expr = F.sum("n").alias("n")
    table = upsert.UpsertTable(
        spark,
        str(tmp_path),
        update_df.schema,
        lambda df: df.groupBy("id").agg(sum_expr),
    )
    table.apply("first", spark.range(100).withColumn("n", F.col("id")))
    for batch_id in "abcdeff":
        table.apply(batch_id, update_df)
    assert dict(table.read().collect()) == {0: 6, **{key: key for key in range(1, 100)}}
    assert [
        pq.read_table(tmp_path / f"parts/{part}").num_rows for part in range(1, 8)
    ] == [100, 100, 1, 100, 1, 1, 1]
    assert table.superseded_paths() == [
        f"{tmp_path}/parts/{part}" for part in (1, 2, 3, 5)
    ]


def test_interrupted_load_is_applied_exactly_once(
    spark, tiny_dir, tmp_path, monkeypatch
):
    original_touch = upsert.touch

    def fail_on_commit_marker(session, path):
        if path.endswith("applied/2"):
            raise InterruptedError
        original_touch(session, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(upsert, "touch", fail_on_commit_marker)
        stores.incremental_monthly_rollup(spark, tiny_dir, str(tmp_path))
    resumed_df = stores.incremental_monthly_rollup(spark, tiny_dir, str(tmp_path))
    assert_same_rows(
        resumed_df, run_sql(stores_sql.INCREMENTAL_MONTHLY_ROLLUP, tiny_dir)
    )
    with pytest.raises(ValueError, match="end on 2015-01-01 2015-12-01"):
        stores.incremental_monthly_rollup(spark, tiny_dir, str(tmp_path), load_ends=())


def test_daily_upload_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = stores.daily_upload_merge(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    n_rejected = spark.read.parquet(str(tmp_path / "daily_quarantine")).count()
    assert_same_rows(
        stores.daily_upload_merge(spark, awkward_dir, str(tmp_path)), first_result
    )
    assert (
        spark.read.parquet(str(tmp_path / "daily_quarantine")).count() == n_rejected > 0
    )


def test_cli_passes_options_and_writes_result(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "backtest_autoregression",
            tiny_dir,
            str(tmp_path),
            "--orders",
            "2",
            "5",
            "--start",
            "2015-12-20",
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "results/backtest_autoregression"))
    assert {(row.cutoff_date, row.p) for row in result_df.collect()} == {
        (date(2015, 12, 20), 2),
        (date(2015, 12, 20), 5),
    }


@pytest.mark.parametrize("command", ["", *cli.COMMANDS])
def test_every_command_has_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command.split(), "--help"])
    assert "usage: chronopanel" in capsys.readouterr().out
