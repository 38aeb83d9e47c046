"""Registry of candidate models for forecasting daily pollution, and their configurable settings."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import astuple, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from chronopanel.models.additive import AdditiveSpec
from chronopanel.models.arima import Arima
from chronopanel.models.arima_order import ArimaOrder
from chronopanel.models.validation import Forecaster, invert_log_transform
from chronopanel.plans.modelling import DAILY_ORDER
from chronopanel.plans.series import TARGET, complete_daily_means, with_site_holidays
from chronopanel.sources.tables import DAILY_MEASURES


@dataclass(frozen=True)
class ModelSpec:
    """A model and the preprocessing that builds its input from the daily readings.

    Measures in `logged` are log-transformed for the model, but predictions are always stored and scored on the original
    scale. Only days with a positive mean for every measure in `required` are kept, so that models with different
    regressors can be compared on the same days. The optional `enrich` hook takes the daily DataFrame and the data
    directory, and adds feature columns.
    """

    model: Forecaster
    logged: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    enrich: Callable[[DataFrame, str], DataFrame] | None = None

    @property
    def regressors(self) -> tuple[str, ...]:
        """The model's regressors that are in `DAILY_MEASURES`."""
        return tuple(
            name
            for name in getattr(self.model, "regressors", ())
            if name in DAILY_MEASURES
        )

    def with_settings(self, **settings: Any) -> ModelSpec:
        """Return a copy of this spec with `logged`, `required` or model fields overridden. None values are ignored.

        For ARIMA models, specify orders with `order` (p, d, q), `seasonal_order` (P, D, Q, period) and `trend`.
        """
        overrides = {
            name: value for name, value in settings.items() if value is not None
        }
        spec_overrides = {
            name: overrides.pop(name)
            for name in ("logged", "required")
            if name in overrides
        }
        if unknown := set(overrides.get("regressors", ())).union(
            *spec_overrides.values()
        ) - set(DAILY_MEASURES):
            raise ValueError(
                f"unknown measures {sorted(unknown)}; choose from {', '.join(DAILY_MEASURES)}"
            )
        if isinstance(self.model, Arima):
            *orders, trend = astuple(self.model.order)
            orders = *overrides.pop("order", orders[:3]), *overrides.pop(
                "seasonal_order", orders[3:]
            )
            overrides["order"] = ArimaOrder(
                *orders, trend=overrides.pop("trend", trend)
            )
        if unsupported := [name for name in overrides if not hasattr(self.model, name)]:
            raise ValueError(
                f"{type(self.model).__name__} has no setting {', '.join(unsupported)}"
            )
        return replace(
            self,
            model=replace(self.model, **overrides) if overrides else self.model,
            **spec_overrides,
        )

    def days(self, readings: DataFrame, data_dir: str) -> DataFrame:
        """Return one row per site and valid day, before any log transform."""
        daily_df = complete_daily_means(
            readings,
            [TARGET, *self.regressors, *self.required],
            [*self.logged, *self.required],
        )
        return self.enriched(daily_df, data_dir)

    def enriched(self, daily_df: DataFrame, data_dir: str) -> DataFrame:
        """Apply the `enrich` hook, if set, to historical or future daily rows."""
        return self.enrich(daily_df, data_dir) if self.enrich else daily_df

    def on_original_scale(self, predictions: DataFrame) -> DataFrame:
        """Convert predictions and actuals back to the original scale if the target was log-transformed."""
        return (
            invert_log_transform(predictions) if TARGET in self.logged else predictions
        )


MODEL_SPECS = {
    "ADDITIVE": ModelSpec(
        AdditiveSpec(changepoints=30, change_scale=0.5, holidays="holiday_names"),
        (TARGET,),
        enrich=with_site_holidays,
    ),
    "SARIMA": ModelSpec(Arima(DAILY_ORDER, min_rows=60), (TARGET,)),
    "SARIMAX": ModelSpec(
        Arima(DAILY_ORDER, ("humidity", "precip_cum"), min_rows=60),
        (TARGET, "humidity"),
    ),
}
# Alias: the additive model is best known as Prophet.
MODEL_SPECS["PROPHET"] = MODEL_SPECS["ADDITIVE"]


def get_model_spec(
    name: str, custom_specs: Mapping[str, ModelSpec] | None = None
) -> ModelSpec:
    """Look up a model spec by case-insensitive name in `MODEL_SPECS` and the caller's `custom_specs`."""
    registry = {
        key.upper(): spec
        for key, spec in {**MODEL_SPECS, **(custom_specs or {})}.items()
    }
    if name.upper() not in registry:
        raise ValueError(f"unknown model {name!r}; choose from {', '.join(registry)}")
    return registry[name.upper()]
