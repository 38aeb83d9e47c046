"""Regressor values for future periods, so that models with exogenous inputs can forecast beyond the data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronopanel.operators.gaps import extend
from chronopanel.panel import Panel

CALENDAR_DAY = "calendar_day"
SERIES_MEAN = "series_mean"

_DAYS_IN_LEAP_YEAR = 366


def _day_of_year(time: str) -> Column:
    return 100 * F.month(time) + F.dayofmonth(time)


def future_regressors(
    history: DataFrame,
    panel: Panel,
    regressors: Sequence[str],
    periods: int,
    known: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return keys, time, `step`, `regressors` and their `source` for the `periods` after each series' last row.

    Each period takes all of its regressors from the first source that has them all. In priority order, the sources are
    the `known` panels (keyed by source name), the series' means for the same month and day ('calendar_day'), and its
    overall means ('series_mean'). If none matches, the regressors and `source` are null. `history` is read three times.
    """

    def build_candidate(source: str, values: Iterable[Column]) -> Column:
        fields = [
            value.cast("double").alias(name) for name, value in zip(regressors, values)
        ]
        return F.struct(*fields, F.lit(source).alias("source")).alias("_offer")

    day_of_year = _day_of_year(panel.time).alias("_day_of_year")
    complete_history = history.dropna(subset=list(regressors))
    means = [F.avg(name) for name in regressors]
    complete_known = {
        name: rows.dropna(subset=list(regressors))
        for name, rows in (known or {}).items()
    }
    sources = [
        *(
            rows.select(*panel.index, build_candidate(name, map(F.col, regressors)))
            for name, rows in complete_known.items()
        ),
        complete_history.groupBy(*panel.keys, day_of_year).agg(
            build_candidate(CALENDAR_DAY, means)
        ),
        complete_history.groupBy(*panel.keys).agg(build_candidate(SERIES_MEAN, means)),
    ]
    future = (
        extend(history, panel, periods)
        .filter("step > 0")
        .select("*", day_of_year, F.lit(None).alias("_taken"))
    )
    for source in sources:
        joined = future.join(source, source.drop("_offer").columns, "left")
        future = joined.withColumn("_taken", F.coalesce("_taken", "_offer")).drop(
            "_offer"
        )
    return future.select(*panel.index, "step", "_taken.*")


def with_usual_regressors(
    df: DataFrame, panel: Panel, target: str, regressors: Sequence[str]
) -> DataFrame:
    """Replace `regressors` in rows with a null `target` by the historical means that `future_regressors` uses.

    The means use only the series' complete rows. A panel already partitioned by series is not shuffled.
    """
    is_complete = F.forall(
        F.array(*map(F.isnotnull, (target, *regressors))), lambda is_present: is_present
    )
    windows = Window.partitionBy(*panel.keys, _day_of_year(panel.time)), panel.whole

    def historical_mean(name: str) -> Column:
        return F.coalesce(
            *[
                F.avg(F.when(is_complete, F.col(name))).over(window)
                for window in windows
            ]
        )

    return df.withColumns(
        {
            name: F.when(F.isnull(target), historical_mean(name)).otherwise(F.col(name))
            for name in regressors
        }
    )


def _seasonal_mean(value: Column, panel: Panel, reach: int) -> Column:
    """Return the series' mean within `reach` days of the row's day of year, or its overall mean if that is null.

    The window wraps around the year boundary.
    """
    day_window = panel.whole.orderBy(F.dayofyear(panel.time))
    frames = (
        day_window.rangeBetween(-reach, reach),
        day_window.rangeBetween(-_DAYS_IN_LEAP_YEAR, reach - _DAYS_IN_LEAP_YEAR),
        day_window.rangeBetween(_DAYS_IN_LEAP_YEAR - reach, _DAYS_IN_LEAP_YEAR),
    )
    total = sum(F.coalesce(F.sum(value).over(frame), F.lit(0.0)) for frame in frames)
    count = sum(F.count(value).over(frame) for frame in frames)
    return F.coalesce(F.try_divide(total, count), F.avg(value).over(panel.whole))


def with_expected_regressors(
    df: DataFrame, panel: Panel, target: str, regressors: Sequence[str], reach: int = 15
) -> DataFrame:
    """Replace `regressors` in rows with a null `target` by forecasts based on the rows with a non-null `target`.

    The forecast is the seasonal mean within `reach` days of that day of year, plus the last observed anomaly (deviation
    from the seasonal mean), which decays each period. The decay factor is the least-squares AR(1) coefficient of the
    anomalies, clamped to [0, 1]. Forecasts are clamped to the series' observed range, and are null if it has no
    observations. A panel already partitioned by series is not shuffled.
    """
    if not 0 <= reach < _DAYS_IN_LEAP_YEAR // 2:
        raise ValueError("reach must be at least 0 and under half a year")
    observed = {name: F.when(F.isnotnull(target), F.col(name)) for name in regressors}
    running_window = panel.forward.rowsBetween(Window.unboundedPreceding, 0)
    is_consecutive = (
        panel.grain.between(F.lag(panel.time).over(panel.forward), panel.time) == 1
    )

    def build_anomalies(name: str) -> Column:
        anomaly = observed[name] - F.col(f"_usual_{name}")
        timestamped = F.when(
            anomaly.isNotNull(),
            F.struct(F.col(panel.time).alias("time"), anomaly.alias("departure")),
        )
        lagged = F.when(
            is_consecutive & anomaly.isNotNull(), F.lag(anomaly).over(panel.forward)
        )
        return F.struct(
            anomaly.alias("now"),
            lagged.alias("before"),
            F.last(timestamped, True).over(running_window).alias("last"),
        )

    def forecast_regressor(name: str) -> Column:
        current, lagged, latest = (
            F.col(f"_departures_{name}")[field] for field in ("now", "before", "last")
        )
        slope = F.try_divide(
            F.sum(current * lagged).over(panel.whole),
            F.sum(lagged * lagged).over(panel.whole),
        )
        decay_factor = F.least(F.greatest(slope, F.lit(0.0)), F.lit(1.0))
        decayed_anomaly = latest["departure"] * decay_factor ** panel.grain.between(
            latest["time"], panel.time
        )
        forecast = F.col(f"_usual_{name}") + F.coalesce(decayed_anomaly, F.lit(0.0))
        min_value = F.min(observed[name]).over(panel.whole)
        max_value = F.max(observed[name]).over(panel.whole)
        return F.when(
            F.isnull(target), F.least(F.greatest(forecast, min_value), max_value)
        ).otherwise(F.col(name))

    return (
        df.withColumns(
            {
                f"_usual_{name}": _seasonal_mean(observed[name], panel, reach)
                for name in regressors
            }
        )
        .withColumns(
            {f"_departures_{name}": build_anomalies(name) for name in regressors}
        )
        .withColumns({name: forecast_regressor(name) for name in regressors})
        .select(df.columns)
    )
