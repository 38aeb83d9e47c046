"""Exogenous regressors for models: what-if scenarios, interventions and holidays."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronopanel.functions.values import as_column
from chronopanel.operators.reshape import stack_variants
from chronopanel.operators.splits import is_training
from chronopanel.panel import Panel

STEP, IMPULSE = "step", "impulse"
BASELINE = "baseline"


def scaled_in_test(regressor: Column | str, factor: float) -> Column:
    """Multiply the regressor by `factor` on test rows, leaving training rows unchanged."""
    regressor = as_column(regressor)
    return F.when(is_training(), regressor).otherwise(regressor * factor)


def fixed_in_test(regressor: Column | str, level: float) -> Column:
    """Set the regressor to `level` on test rows, leaving training rows unchanged."""
    return F.when(is_training(), as_column(regressor)).otherwise(level)


def expand_scenarios(
    df: DataFrame,
    regressors: Sequence[str],
    scenarios: Sequence[str],
    positive_cols: Sequence[str] = (),
) -> DataFrame:
    """Emit each row once unchanged, with `scenario` set to 'baseline', and once for each of `scenarios`.

    `df` must have a `split` column. A scenario is a name followed by changes to the test rows, either a factor or a
    constant per regressor, as in 'dry:humidity*0.9,rain=0'. It is rejected if it would make a regressor non-finite, or
    make any of `positive_cols` (such as log-transformed regressors) zero or negative.
    """
    baseline_cols = {name: F.col(name) for name in regressors}
    variants = {BASELINE: baseline_cols}
    for scenario in scenarios:
        name, _, changes = scenario.partition(":")
        matches = [
            re.fullmatch(r"(\w+)([*=])(.+)", change) for change in changes.split(",")
        ]
        if name in variants or not all(
            match and match[1] in regressors for match in matches
        ):
            raise ValueError(
                f"scenario {scenario!r} needs a new name and changes like x*0.9 or x=0 to {regressors}"
            )
        if not all(
            (0 if match[1] in positive_cols else -math.inf) < float(match[3]) < math.inf
            for match in matches
        ):
            raise ValueError(
                f"scenario {scenario!r} must keep all regressors finite, and {positive_cols} above zero"
            )
        operations = {"*": scaled_in_test, "=": fixed_in_test}
        variants[name] = baseline_cols | {
            match[1]: operations[match[2]](match[1], float(match[3]))
            for match in matches
        }
    return df.select(
        *[name for name in df.columns if name not in regressors],
        stack_variants("scenario", variants),
    )


def filter_valid_interventions(interventions: DataFrame) -> DataFrame:
    """Trim and lower-case `effect_kind`, then keep interventions with a known kind and a non-null `start_date`."""
    normalised_df = interventions.withColumn(
        "effect_kind", F.lower(F.trim("effect_kind"))
    )
    return normalised_df.filter(
        F.col("effect_kind").isin(STEP, IMPULSE) & F.isnotnull("start_date")
    )


def intervention_dummies(
    daily_df: DataFrame, panel: Panel, interventions: DataFrame, n_salts: int = 64
) -> DataFrame:
    """Return one row per intervention and day of its series, with the dummy variable `regressor`.

    The dummy is 1.0 from the start date onwards for a step, and only on that date for an impulse. The join is salted
    by date to mitigate skew, so a series with many interventions is spread over up to `n_salts` tasks.
    """
    salted_days = daily_df.withColumn(
        "_salt", F.pmod(F.hash(panel.time), F.lit(n_salts))
    )
    salted_interventions = filter_valid_interventions(interventions).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    days_since_start = F.datediff(panel.time, "start_date")
    is_active = F.when(F.col("effect_kind") == STEP, days_since_start >= 0).otherwise(
        days_since_start == 0
    )
    joined_df = salted_days.join(salted_interventions, [*panel.keys, "_salt"]).drop(
        "_salt"
    )
    return joined_df.withColumn("regressor", is_active.cast("double"))


def with_intervention_events(
    daily_df: DataFrame, panel: Panel, interventions: DataFrame
) -> DataFrame:
    """Add `events`: a label for the latest step in effect on the row's date, plus 'impulse' if one occurs that day.

    One effect per interval between steps is equivalent to one dummy per step, but needs at most two labels per row
    however many interventions a series has. Impulses share a label so that past impulses inform future ones.
    """
    is_step = F.col("effect_kind") == STEP
    intervention_starts = (
        filter_valid_interventions(interventions)
        .groupBy(*panel.keys, F.col("start_date").alias(panel.time))
        .agg(
            F.bool_or(is_step).alias("_has_step"),
            F.bool_or(~is_step).alias("_has_impulse"),
        )
    )
    latest_step = F.max(F.when(F.col("_has_step"), F.col(panel.time))).over(
        panel.forward
    )
    events = F.array(
        F.concat(F.lit(f"{STEP} "), latest_step.cast("string")),
        F.when(F.col("_has_impulse"), IMPULSE),
    )
    return (
        daily_df.withColumn("_is_day", F.lit(True))
        .join(intervention_starts, panel.index, "full")
        .withColumn("events", F.array_compact(events))
        .filter("_is_day")
        .select(*daily_df.columns, "events")
    )


def with_holidays(daily_df: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    """Add `holiday_names`: the sorted holidays for the row's `country_code` and date, or an empty array.

    `calendar` has `country_code`, `holiday_date` and `holiday_name`. It is first aggregated to one row per country
    and date, so the join never duplicates rows.
    """
    holidays = calendar.groupBy(
        "country_code", F.col("holiday_date").alias(date_col)
    ).agg(F.sort_array(F.collect_set("holiday_name")).alias("holiday_names"))
    joined_df = daily_df.join(holidays, ["country_code", date_col], "left")
    return joined_df.select(
        *daily_df.columns, F.coalesce("holiday_names", F.array()).alias("holiday_names")
    )
