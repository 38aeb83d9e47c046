"""Per-series reports: the tables behind the standard time series diagnostic charts.

Each job aggregates the raw table into series once and writes all of its Parquet tables concurrently from that result.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopanel.models.arima import Arima
from chronopanel.models.arima_order import ArimaOrder
from chronopanel.operators import residuals, stationarity, summaries
from chronopanel.operators.autocorrelation import correlogram, power_spectrum
from chronopanel.operators.decompose import (
    decompose,
    periodic_stl,
    with_centred_trend,
    with_seasonal_components,
)
from chronopanel.operators.gaps import count_periods, fill_gaps
from chronopanel.operators.power import fit_yeo_johnson
from chronopanel.operators.profile import count_nulls
from chronopanel.operators.reshape import unpivot_to_series, stack_variants
from chronopanel.operators.rollup import (
    finalise_rollup,
    means,
    merge_partials,
    partial_rollup,
    rollup,
)
from chronopanel.operators.transform import difference, rolling_mean, rolling_std
from chronopanel.panel import DAY, MONTH, WEEK, Panel, get_grain, grain_from_column
from chronopanel.plans.profiling import monthly_bands, yearly_profiles
from chronopanel.plans.series import (
    CHARTED_MEASURES,
    MEASURE_DAYS,
    SITE_DAYS,
    SITE_WEEKS,
    TARGET,
    daily_sensor_means,
    dated,
    prepare_model_input,
    preaggregate_hot_sites,
    non_null_daily_means,
    weekly_series,
)
from chronopanel.sources.panel_table import panel_exists, read_panel, write_panel
from chronopanel.sources.storage import (
    materialize,
    materialize_partitioned,
    resolve_output_dir,
    write_tables,
)
from chronopanel.sources.tables import DAILY_READINGS, HOURLY_MEASURES, HOURLY_READINGS

PERIODS_PER_YEAR = {DAY: 365, WEEK: 52, MONTH: 12}

# Output subdirectories for the panel tables built from each readings table.
DAILY_PANELS = "panels/daily_readings"
HOURLY_PANELS = "panels/hourly_readings"


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: int = 120,
) -> DataFrame:
    """Return summary statistics for the daily sensor and temperature means of the hourly data.

    Writes the statistics to `exploration`, along with null counts for the raw columns and the histograms, box plots,
    monthly bands, decompositions and periodograms of the same daily series.
    """
    hourly = HOURLY_READINGS.read_checked(spark, data_dir)
    readings = dated(hourly)
    # Repartition by site once; `unpivot_to_series` requests the same partitioning, so it adds no shuffle.
    # Size the partitions for twice the gap-filled row count, since partitioning by site leaves them skewed.
    n_rows = 2 * count_periods(readings, SITE_DAYS)
    by_site = daily_sensor_means(
        preaggregate_hot_sites(readings, CHARTED_MEASURES),
        n_rows * len(CHARTED_MEASURES),
        SITE_DAYS.keys,
    )
    daily = unpivot_to_series(
        materialize_partitioned(by_site), SITE_DAYS, CHARTED_MEASURES, n_rows
    )
    gap_filled = materialize_partitioned(fill_gaps(daily, MEASURE_DAYS, "value"))
    summary_stats = summaries.describe(daily, MEASURE_DAYS, "value")
    tables = {
        "description": summary_stats.withColumnsRenamed(
            {"n": "n_days", "n_missing": "n_missing_days"}
        ),
        "missing_counts": count_nulls(hourly),
        "histograms": summaries.histogram(daily, MEASURE_DAYS, "value"),
        "box_plots": summaries.box_plots(daily, MEASURE_DAYS, "value"),
        "monthly_bands": monthly_bands(daily),
        "decompositions": decompose(gap_filled, MEASURE_DAYS, "value", period),
        "periodograms": power_spectrum(gap_filled, MEASURE_DAYS, "value"),
    }
    return write_tables(f"{resolve_output_dir(spark, output_dir)}/exploration", tables)[
        "description"
    ]


def _site_panel(grain: str) -> Panel:
    return replace(SITE_DAYS, grain=get_grain(grain))


def _build_measure_series(
    readings: DataFrame, measure: str, grain: str, panels_dir: str
) -> tuple[DataFrame, Panel]:
    """Build each site's gap-filled series of daily, weekly or monthly means, indexed by period end date.

    The result is stored as a panel table in `panels_dir/<measure>/<grain>`, so downstream tables need no shuffle.
    """
    measures = [name for name in HOURLY_MEASURES if name in readings.columns]
    panel = _site_panel(grain)
    if measure not in measures:
        raise ValueError(
            f"unknown measure {measure!r}; choose from {', '.join(measures)}"
        )
    period_means = non_null_daily_means(
        readings.withColumn("obs_date", panel.grain.period_end("obs_date")), measure
    )
    return (
        write_panel(
            fill_gaps(period_means, panel, measure),
            panel,
            f"{panels_dir}/{measure}/{grain}",
        ),
        panel,
    )


def _build_analysis_tables(
    series: DataFrame,
    panel: Panel,
    measure: str,
    min_length: int,
    max_lag: int,
    window: int,
) -> dict[str, DataFrame]:
    rolling_stats = {
        "moving_mean": rolling_mean(measure, panel.forward, window),
        "moving_std": rolling_std(measure, panel.forward, window),
    }
    return {
        "status": stationarity.series_status(series, panel, measure, min_length),
        "autocorrelations": correlogram(series, panel, measure, max_lag),
        "unit_root": stationarity.adf(series, panel, measure, min_length),
        "moving_statistics": series.withColumns(rolling_stats),
    }


def _build_seasonality_tables(
    series: DataFrame, panel: Panel, measure: str, period: int
) -> dict[str, DataFrame]:
    with_trend = with_centred_trend(series.drop("is_filled"), panel, measure, period)
    decomposed = with_seasonal_components(
        with_trend,
        panel,
        measure,
        period,
        {"add_": "additive", "mul_": "multiplicative"},
    )
    components = [
        "trend",
        "add_seasonal",
        "add_residual",
        "mul_seasonal",
        "mul_residual",
    ]
    reason = F.when(F.count("*") < 2 * period, "too_short").when(
        F.min(measure) <= 0, "not_positive"
    )
    periodicity = "week" if panel.grain == WEEK else "month"
    return {
        "decompositions": decomposed.select(
            *panel.index, F.col(measure).alias("observed"), *components
        ),
        f"{periodicity}_profiles": yearly_profiles(series, measure).filter(
            F.col("periodicity") == periodicity
        ),
        "unfit_series": series.groupBy("site_id").agg(reason.alias("reason")).dropna(),
    }


def _summarize_report(
    report: dict[str, DataFrame], extra_stats: DataFrame, *columns: str
) -> DataFrame:
    """Join each series' status to `columns` from its correlogram, unit-root test and `extra_stats` (null unless 'ok')."""
    sorted_by_lag = F.sort_array(F.collect_list(F.struct("lag_no", "acf", "pacf")))
    positive_lags = report["autocorrelations"].filter(F.col("lag_no") > 0)
    correlations = positive_lags.groupBy("site_id").agg(
        sorted_by_lag["acf"].alias("acf"), sorted_by_lag["pacf"].alias("pacf")
    )
    unit_root = (
        report["unit_root"]
        .drop("n")
        .withColumnsRenamed({"used_lag": "adf_lag", "statistic": "adf_statistic"})
    )
    joined = (
        report["status"]
        .join(correlations, "site_id", "left")
        .join(unit_root, "site_id")
        .join(extra_stats, "site_id", "left")
    )
    masked_cols = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name) for name in columns
    ]
    return joined.select(*report["status"].columns, *masked_cols)


def _build_combined_report(
    series: DataFrame,
    panel: Panel,
    measure: str,
    max_lag: int,
    window: int,
    report_dir: str,
) -> DataFrame:
    periods_per_year = PERIODS_PER_YEAR[panel.grain]
    tables = _build_analysis_tables(
        series, panel, measure, 2 * periods_per_year, max_lag, window
    )
    report = write_tables(
        report_dir,
        tables | _build_seasonality_tables(series, panel, measure, periods_per_year),
    )
    seasonal_by_date = F.sort_array(
        F.collect_list(F.struct("obs_date", "add_seasonal"))
    )["add_seasonal"]
    patterns = (
        report["decompositions"]
        .groupBy("site_id")
        .agg(F.slice(seasonal_by_date, 1, periods_per_year).alias("seasonal"))
    )
    return _summarize_report(
        report, patterns, "acf", "adf_lag", "adf_statistic", "seasonal"
    )


def series_analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    measure: str = TARGET,
    grain: str = "day",
    max_lag: int = 50,
    window: int = 4,
) -> DataFrame:
    """Analyse each site's daily, weekly or monthly series of `measure` and return one row per series.

    Writes the series status, autocorrelations, unit-root test and rolling statistics over `window` periods to
    `analysis/<measure>/<grain>`. `n_filled` is the number of interpolated periods. A series is tested only if it has
    at least twice as many periods as lags.
    """
    output_root = resolve_output_dir(spark, output_dir)
    readings = DAILY_READINGS.read_checked(spark, data_dir)
    series, panel = _build_measure_series(
        readings, measure, grain, f"{output_root}/{DAILY_PANELS}"
    )
    tables = _build_analysis_tables(
        series, panel, measure, 2 * (max_lag + 1), max_lag, window
    )
    report = write_tables(f"{output_root}/analysis/{measure}/{grain}", tables)
    latest_aggs = [
        F.max_by(f"moving_{name}", "obs_date").alias(f"last_{name}")
        for name in ("mean", "std")
    ]
    latest_stats = report["moving_statistics"].groupBy("site_id").agg(*latest_aggs)
    return _summarize_report(
        report,
        latest_stats,
        "acf",
        "pacf",
        "adf_lag",
        "adf_statistic",
        "last_mean",
        "last_std",
    )


def seasonality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    measure: str = TARGET,
    grain: str = "day",
    period: int | None = None,
    max_lag: int = 110,
) -> DataFrame:
    """Return the additive and multiplicative decompositions of each site's daily, weekly or monthly `measure` series.

    `period` defaults to one year. The output in `seasonality/<measure>/<grain>` also includes means by year and month
    or week, long-lag autocorrelations, and the series that are 'too_short' (no decomposition) or 'not_positive' (no
    multiplicative decomposition).
    """
    output_root = resolve_output_dir(spark, output_dir)
    readings = DAILY_READINGS.read_checked(spark, data_dir)
    series, panel = _build_measure_series(
        readings, measure, grain, f"{output_root}/{DAILY_PANELS}"
    )
    tables = _build_seasonality_tables(
        series, panel, measure, period or PERIODS_PER_YEAR[panel.grain]
    )
    tables["autocorrelations"] = correlogram(series, panel, measure, max_lag)
    return write_tables(f"{output_root}/seasonality/{measure}/{grain}", tables)[
        "decompositions"
    ]


def weekly_series_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    measure: str = TARGET,
    grain: str = "week",
    max_lag: int = 50,
    window: int = 4,
) -> DataFrame:
    """Run the analysis and seasonality reports on series rolled up from the raw hourly readings.

    A series needs at least two years of data. `seasonal` holds one year of its additive seasonal component, starting
    at its first period. Writes the tables of both reports to `series_report/<measure>/<grain>`.
    """
    output_root = resolve_output_dir(spark, output_dir)
    readings = dated(HOURLY_READINGS.read_checked(spark, data_dir))
    series, panel = _build_measure_series(
        readings, measure, grain, f"{output_root}/{HOURLY_PANELS}"
    )
    return _build_combined_report(
        series,
        panel,
        measure,
        max_lag,
        window,
        f"{output_root}/series_report/{measure}/{grain}",
    )


def series_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    measure: str = TARGET,
    grain: str = "day",
) -> DataFrame:
    """Write each site's gap-filled daily, weekly or monthly `measure` series, bucketed by site, for `panel_reports`.

    Overwrites `panels/daily_readings/<measure>/<grain>`. `is_filled` flags the interpolated periods.
    """
    panels_dir = f"{resolve_output_dir(spark, output_dir)}/{DAILY_PANELS}"
    return _build_measure_series(
        DAILY_READINGS.read_checked(spark, data_dir), measure, grain, panels_dir
    )[0]


def panel_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    measure: str = TARGET,
    grain: str = "day",
    max_lag: int = 110,
    window: int = 4,
) -> DataFrame:
    """Run the analysis and seasonality reports on the stored `series_panel` table without reshuffling its series.

    The readings are read only if the panel does not exist yet; run `series_panel` to refresh it. The result has the
    same schema as `weekly_series_report`. Writes the tables of both reports to `panel_reports/<measure>/<grain>`.
    """
    output_root = resolve_output_dir(spark, output_dir)
    panel = _site_panel(grain)
    panel_path, report_dir = (
        f"{output_root}/{name}/{measure}/{grain}"
        for name in (DAILY_PANELS, "panel_reports")
    )
    if not panel_exists(spark, panel_path):
        series_panel(spark, data_dir, output_root, measure=measure, grain=grain)
    return _build_combined_report(
        read_panel(spark, panel_path), panel, measure, max_lag, window, report_dir
    )


def stationarity_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    measures: tuple[str, ...] = (TARGET, "temperature"),
) -> DataFrame:
    """Analyse trend, seasonality and unit roots of each site's `measures` at daily, weekly and monthly grain.

    Writes the series status, STL decompositions, autocorrelations and unit-root tests to `stationarity`. All grains
    and measures share one query plan, with the grain as an additional key.
    """
    agg_spec, min_length = means(measures), 12
    grain_panel = Panel(
        ("site_id", "grain"),
        "period_end",
        grain_from_column("grain", list(PERIODS_PER_YEAR)),
    )
    panel = grain_panel.by("measure")
    daily_partials = partial_rollup(
        dated(HOURLY_READINGS.read_checked(spark, data_dir)), SITE_DAYS.index, agg_spec
    )
    period_ends = stack_variants(
        "grain",
        {
            grain.name: {"period_end": grain.period_end("obs_date")}
            for grain in PERIODS_PER_YEAR
        },
    )
    period_means = finalise_rollup(
        merge_partials(
            daily_partials.select("*", period_ends), grain_panel.index, agg_spec
        ),
        agg_spec,
    )
    series = materialize(
        fill_gaps(
            unpivot_to_series(materialize(period_means), grain_panel, measures),
            panel,
            "value",
        )
    )
    periods_per_year = F.coalesce(
        *[
            F.when(F.col("grain") == grain.name, length)
            for grain, length in PERIODS_PER_YEAR.items()
        ]
    )
    tables = {
        "status": stationarity.series_status(series, panel, "value", min_length),
        "decompositions": periodic_stl(series, panel, "value", periods_per_year),
        "autocorrelations": correlogram(series, panel, "value"),
        "unit_root": stationarity.adf_with_trend(series, panel, "value", min_length),
    }
    report = write_tables(
        f"{resolve_output_dir(spark, output_dir)}/stationarity", tables
    )

    join_keys = list(panel.keys)
    is_ok = F.col("status") == "ok"
    return (
        report["status"]
        .join(report["unit_root"].drop("n"), join_keys)
        .join(
            report["autocorrelations"].filter(F.col("lag_no") == 1), join_keys, "left"
        )
        .withColumns(
            {
                "acf_1": F.when(is_ok, F.col("acf")),
                "adf_statistic": F.when(is_ok, F.col("statistic")),
            }
        )
        .select(
            "site_id",
            "measure",
            "grain",
            "n",
            "used_lag",
            "status",
            "acf_1",
            "adf_statistic",
        )
    )


def weekly_arma_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    p: int = 4,
    q: int = 4,
) -> DataFrame:
    """Fit an ARMA model with a constant mean to each site's weekly pollution and test its residuals.

    `params` lists the mean, the autoregressive and moving-average coefficients, and the noise variance.
    Writes each coefficient's z-test and the p-values of the residual tests to `weekly_arma`.
    """
    readings = dated(HOURLY_READINGS.read_checked(spark, data_dir))
    weekly = rollup(
        readings,
        ["site_id", WEEK.period_end("obs_date").alias("week_end")],
        means([TARGET]),
    )
    model = Arima(ArimaOrder(p, 0, q, trend="c"), min_rows=PERIODS_PER_YEAR[WEEK])
    fitted_models = model.fit(
        fill_gaps(weekly, SITE_WEEKS, TARGET), SITE_WEEKS, TARGET
    ).materialized()
    tables = {
        "coefficients": fitted_models.coefficients(),
        "residual_tests": fitted_models.residual_tests(),
    }
    residual_tests = write_tables(
        f"{resolve_output_dir(spark, output_dir)}/weekly_arma", tables
    )["residual_tests"]
    test_statistics = residual_tests.select(
        "site_id", "jarque_bera", "ljung_box", "arch"
    )
    return (
        fitted_models.summary()
        .drop("bic", "hqic")
        .join(test_statistics, "site_id", "left")
    )


def weekly_identification_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: int = 120,
    max_lag: int = 50,
) -> DataFrame:
    """Compute model identification diagnostics for each site's weekly pollution and return one row per series.

    `adf_p_value` and `kpss_p_value` indicate whether to difference, and a `best_lambda` far from 1 suggests a power
    transformation. The output in `weekly_identification` also includes the additive decomposition, the periodogram,
    and the autocorrelations of the differenced series, for choosing the model orders.
    """
    weekly = materialize(weekly_series(HOURLY_READINGS.read_checked(spark, data_dir)))
    differenced = weekly.withColumn(
        "change", difference("pm_final", SITE_WEEKS.forward)
    ).dropna(subset="change")
    tables = {
        "unit_root": stationarity.adf(weekly, SITE_WEEKS, "pm_final"),
        "level_stationarity": stationarity.kpss(weekly, SITE_WEEKS, "pm_final"),
        "powers": fit_yeo_johnson(weekly, SITE_WEEKS, "pm_final"),
        "decompositions": decompose(weekly, SITE_WEEKS, "pm_final", period),
        "periodograms": power_spectrum(weekly, SITE_WEEKS, "pm_final"),
        "change_autocorrelations": correlogram(
            differenced, SITE_WEEKS, "change", max_lag
        ),
    }
    report = write_tables(
        f"{resolve_output_dir(spark, output_dir)}/weekly_identification", tables
    )
    adf_results = report["unit_root"].select(
        "site_id", "n", F.col("p_value").alias("adf_p_value")
    )
    kpss_results = report["level_stationarity"].select(
        "site_id", F.col("p_value").alias("kpss_p_value")
    )
    return adf_results.join(kpss_results, "site_id").join(report["powers"], "site_id")


def arima_residual_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    order: tuple[int, ...] = (1, 1, 2),
    regressors: tuple[str, ...] = ("humidity", "precip_cum"),
    logged: tuple[str, ...] = (TARGET, "humidity"),
    max_lag: int = 40,
) -> DataFrame:
    """Test whether the residuals of an ARIMA model of daily pollution are white noise; return the results per site.

    The output in `arima_residuals` also includes the data for the four standard diagnostic plots: the standardised
    residuals, their density, their normal Q-Q pairs and their autocorrelations.
    """
    model_input = prepare_model_input(
        DAILY_READINGS.read_checked(spark, data_dir), [TARGET, *regressors], logged
    )
    fitted_models = (
        Arima(ArimaOrder(*order), regressors, min_rows=60)
        .fit(model_input, SITE_DAYS, TARGET)
        .materialized()
    )
    std_residuals = fitted_models.standardised_residuals()
    tables = {
        "residuals": std_residuals,
        "density": residuals.error_density(std_residuals, SITE_DAYS, "standardised"),
        "quantile_pairs": residuals.normal_quantile_pairs(
            std_residuals, SITE_DAYS, "standardised"
        ),
        "autocorrelations": correlogram(
            std_residuals, SITE_DAYS, "standardised", max_lag
        ),
        "tests": fitted_models.residual_tests(),
    }
    return write_tables(
        f"{resolve_output_dir(spark, output_dir)}/arima_residuals", tables
    )["tests"]
