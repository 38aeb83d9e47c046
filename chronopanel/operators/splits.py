"""Train/test splits and walk-forward cross-validation for time series."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronopanel.operators.per_series import repartition_by_series
from chronopanel.panel import DAY, Grain, Panel
from chronopanel.session import parallelism

SPLIT, TRAIN, TEST = "split", "train", "test"
CUTOFF_COLUMN = "cutoff_date"


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST)


def is_training() -> Column:
    """Return whether a row's `split` is 'train'."""
    return F.col(SPLIT) == TRAIN


def split_by_holdout(panel: Panel, test_size: int) -> Column:
    """Label the last `test_size` rows of each series 'test' and the rest 'train'."""
    return _split_label(panel.position < panel.length - test_size)


def split_by_position(panel: Panel, train_size: int) -> Column:
    """Label the first `train_size` rows of each series 'train' and the rest 'test'."""
    return _split_label(panel.position < train_size)


def split_by_fraction(panel: Panel, fraction: float) -> Column:
    """Label the first floor(fraction * n) rows of each series of length n 'train' and the rest 'test'."""
    # Use Decimal because 0.7 * 90 is slightly less than 63 in floating point.
    return _split_label(
        panel.position < F.floor(panel.length * F.lit(Decimal(str(fraction))))
    )


def split_by_date(panel: Panel, test_start: date) -> Column:
    """Label rows before `test_start` 'train' and the rest 'test'."""
    return _split_label(F.col(panel.time) < test_start)


def split_bounds(df: DataFrame, panel: Panel) -> DataFrame:
    """Return the training start date and the test start and end dates of each series."""
    time = F.col(panel.time)
    return df.groupBy(*panel.keys).agg(
        F.min(F.when(is_training(), time)).alias("train_start"),
        F.min(F.when(~is_training(), time)).alias("test_start"),
        F.max(F.when(~is_training(), time)).alias("test_end"),
    )


def in_slice(panel: Panel, start: int = 0, stop: int | None = None) -> Column:
    """Return whether a row is in the slice `[start:stop]` of its series. Negative indices count from the end."""

    def resolve_index(index: int) -> Column:
        return F.lit(index) if index >= 0 else panel.length + index

    at_or_after_start = panel.position >= resolve_index(start)
    return (
        at_or_after_start
        if stop is None
        else at_or_after_start & (panel.position < resolve_index(stop))
    )


def explode_named_slices(
    df: DataFrame, panel: Panel, slices: Mapping[str, tuple[int, int | None]]
) -> DataFrame:
    """Emit each row once per slice that contains it, adding `pos` and `slice_name`. Bounds work as in `in_slice`."""
    names = F.array_compact(
        F.array(
            *[F.when(in_slice(panel, *bounds), name) for name, bounds in slices.items()]
        )
    )
    tagged_df = df.withColumns({"pos": panel.position, "slice_name": names})
    return tagged_df.withColumn("slice_name", F.explode("slice_name"))


def slice_series(
    df: DataFrame, panel: Panel, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Return rows `[start:stop]` of each series. As in Python, negative indices count from the end."""
    return (
        df.withColumn("_is_kept", in_slice(panel, start, stop))
        .filter("_is_kept")
        .drop("_is_kept")
    )


@dataclass(frozen=True)
class WalkForward:
    """Expanding-window folds with a cutoff every `step` periods from `start`, each tested on the next `horizon` periods.

    Cutoffs are period-end dates at `grain`, and the series must be dated the same way. Cutoffs fall strictly before the
    last date of a series, and before `end` if it is set.
    """

    start: date
    step: int = 15
    horizon: int = 5
    end: date | None = None
    grain: Grain = DAY

    def __post_init__(self) -> None:
        if self.step < 1 or self.horizon < 1:
            raise ValueError("step and horizon must be at least one period")

    def folds(
        self, df: DataFrame, panel: Panel, *, test_by_rows: bool = False
    ) -> DataFrame:
        """Emit each row once per fold that uses it, adding `fold_no`, `cutoff_date` and `split`.

        Test rows are selected by date, so gaps shrink the test set. With `test_by_rows`, the test set is the fold's
        last `horizon` rows instead, which may include rows before the cutoff. A series with many folds is
        replicated across several tasks, each of which generates a subset of the folds.
        """
        n_buckets = parallelism(df.sparkSession)
        last_fold = self._count_before(F.max(panel.time)) - 1
        series_df = _collect_series_rows(
            df, panel, last_fold.alias("_last_fold")
        ).filter(F.col("_last_fold") >= 0)
        replicated_df = series_df.withColumn(
            "_lane",
            F.explode(
                F.sequence(F.lit(0), F.least("_last_fold", F.lit(n_buckets - 1)))
            ),
        )
        fold_numbers = F.sequence("_lane", "_last_fold", F.lit(n_buckets))
        folds_df = self._unpacked(
            self._per_fold(
                repartition_by_series(replicated_df, panel.by("_lane")), fold_numbers
            ),
            df.columns,
            panel,
        )
        return (
            folds_df.withColumn(
                SPLIT, split_by_holdout(panel.by(CUTOFF_COLUMN), self.horizon)
            )
            if test_by_rows
            else folds_df
        )

    def tested_folds(self, df: DataFrame, panel: Panel) -> DataFrame:
        """Return the `folds` that have test rows, as only those need fitting. Each is already in a single partition."""
        fold_numbers = F.array_distinct(
            F.flatten(F.collect_set(self._testing(panel.time)))
        )
        replicated_df = self._per_fold(
            _collect_series_rows(df, panel, fold_numbers.alias("_tested")),
            F.col("_tested"),
        )
        return self._unpacked(
            repartition_by_series(replicated_df, panel.by(CUTOFF_COLUMN)),
            df.columns,
            panel,
        )

    def test_rows(self, df: DataFrame, panel: Panel) -> DataFrame:
        """Return only the test rows of `folds`, without a shuffle."""
        return self._per_fold(df, self._testing(panel.time)).withColumn(
            SPLIT, F.lit(TEST)
        )

    def sizes(self, df: DataFrame, panel: Panel) -> DataFrame:
        """Return `n_train`, `n_test` and `test_end` for each series and cutoff, including empty folds."""
        time = F.col(panel.time)
        # Each row generates the cutoffs in [previous row's date, this row's date). Those folds train on all earlier rows.
        window_columns = {
            "_first": F.coalesce(
                F.lag(self._count_before(time)).over(panel.forward), F.lit(0)
            ),
            "_upcoming": F.collect_list(time).over(
                panel.forward.rowsBetween(0, self.horizon - 1)
            ),
            "n_train": panel.position,
        }
        folds_df = self._per_fold(
            df.withColumns(window_columns),
            _index_range(F.col("_first"), self._count_before(time)),
        )
        test_end = self.grain.shift(CUTOFF_COLUMN, self.horizon)
        n_test = F.size(F.filter("_upcoming", lambda day: day <= test_end))
        return folds_df.select(
            *panel.keys,
            CUTOFF_COLUMN,
            "n_train",
            n_test.alias("n_test"),
            test_end.alias("test_end"),
        )

    def cutoffs_testing(self, time: str) -> Column:
        """Return the cutoffs of the folds whose test window contains `time`, or null if there are none."""
        return F.transform(self._testing(time), self._cutoff)

    def _cutoff(self, fold_no: Column) -> Column:
        return self.grain.shift(F.lit(self.start), fold_no * self.step)

    def _count_before(self, day: Column) -> Column:
        """Count the cutoffs strictly before `day`."""
        elapsed = self.grain.between(F.lit(self.start), F.least(day, F.lit(self.end)))
        return F.greatest(F.ceil(elapsed / self.step).cast("int"), F.lit(0))

    def _testing(self, time: str) -> Column:
        return _index_range(
            self._count_before(self.grain.shift(time, -self.horizon)),
            self._count_before(F.col(time)),
        )

    def _per_fold(self, df: DataFrame, fold_numbers: Column) -> DataFrame:
        return df.withColumn("fold_no", F.explode(fold_numbers)).withColumn(
            CUTOFF_COLUMN, self._cutoff(F.col("fold_no"))
        )

    def _unpacked(
        self, nested_df: DataFrame, columns: list[str], panel: Panel
    ) -> DataFrame:
        exploded_df = nested_df.select(
            *panel.keys, "fold_no", CUTOFF_COLUMN, F.inline("_rows")
        )
        folds_df = exploded_df.filter(
            self.grain.between(CUTOFF_COLUMN, panel.time) <= self.horizon
        )
        return folds_df.select(
            *columns,
            "fold_no",
            CUTOFF_COLUMN,
            _split_label(F.col(panel.time) <= F.col(CUTOFF_COLUMN)).alias(SPLIT),
        )


def _collect_series_rows(df: DataFrame, panel: Panel, extra_agg: Column) -> DataFrame:
    """Return one row per series, with its rows collected into the `_rows` array and one additional aggregate."""
    row_struct = F.struct(*[name for name in df.columns if name not in panel.keys])
    return df.groupBy(*panel.keys).agg(
        F.collect_list(row_struct).alias("_rows"), extra_agg
    )


def _index_range(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1))
