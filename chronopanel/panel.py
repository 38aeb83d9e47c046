"""Panel data definitions: the series key columns, the time column and the time grain."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grain:
    """A time granularity that maps dates to consecutively numbered periods."""

    name: str
    number_of: Callable[[Column | str], Column]
    end_of: Callable[[Column], Column]

    def period_end(self, date: Column | str) -> Column:
        """Return the last day of the period containing `date`."""
        return self.end_of(self.number_of(date))

    def shift(self, date: Column | str, periods: Column | int) -> Column:
        """Shift `date` forward by `periods` periods and return the last day of the resulting period."""
        return self.end_of(self.number_of(date) + periods)

    def between(self, start: Column | str, end: Column | str) -> Column:
        """Return the number of periods from the one containing `start` to the one containing `end`."""
        return self.number_of(end) - self.number_of(start)


DAY = Grain("day", F.unix_date, F.date_from_unix_date)

# Weeks run from Tuesday to Monday. Week 0 ends on 1970-01-05, day 4 of the Unix epoch.
WEEK = Grain(
    "week",
    lambda date: F.ceil((F.unix_date(date) - 4) / 7).cast("int"),
    lambda period_index: F.date_from_unix_date(period_index * 7 + 4),
)

MONTH = Grain(
    "month",
    lambda date: (F.year(date) - 1970) * 12 + F.month(date) - 1,
    lambda period_index: F.last_day(
        F.add_months(F.date_from_unix_date(F.lit(0)), period_index)
    ),
)


def get_grain(name: str) -> Grain:
    """Look up a grain by name: 'day', 'week' or 'month'."""
    grains = {grain.name: grain for grain in (DAY, WEEK, MONTH)}
    if name not in grains:
        raise ValueError(f"unknown grain {name!r}; choose from {', '.join(grains)}")
    return grains[name]


def grain_from_column(column: str, grains: Sequence[Grain]) -> Grain:
    """Build a grain that is resolved per row from the name in `column`, so one query plan can handle several grains."""

    def dispatch(build_expr: Callable[[Grain], Column]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col(column) == grain.name, build_expr(grain))
                for grain in grains
            ]
        )

    return Grain(
        column,
        lambda date: dispatch(lambda grain: grain.number_of(date)),
        lambda period_index: dispatch(lambda grain: grain.end_of(period_index)),
    )


@dataclass(frozen=True)
class Panel:
    """Describes a DataFrame of multiple time series, with at most one row per series and period.

    This invariant makes it safe to process a whole series in one task: however many raw rows a key has,
    a rollup leaves at most one row per calendar period. Raw rows have no such bound, so they are
    processed with `chronopanel.operators.blocks` instead.
    """

    keys: tuple[str, ...]
    time: str
    grain: Grain = DAY

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError(
                "keys must be a non-empty tuple; give a lone series a constant key"
            )

    def by(self, *keys: str) -> Panel:
        """Return a copy of this panel with `keys` appended to its series keys."""
        return replace(self, keys=(*self.keys, *keys))

    @property
    def index(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.time]

    @property
    def whole(self) -> WindowSpec:
        """An unordered window partitioned by the series keys."""
        return Window.partitionBy(*self.keys)

    @property
    def forward(self) -> WindowSpec:
        """A per-series window ordered by time, ascending."""
        return self.whole.orderBy(self.time)

    @property
    def backward(self) -> WindowSpec:
        """A per-series window ordered by time, descending."""
        return self.whole.orderBy(F.desc(self.time))

    @property
    def position(self) -> Column:
        """The zero-based row index within each series."""
        return F.row_number().over(self.forward) - 1

    @property
    def length(self) -> Column:
        """The row count of each series."""
        return F.count("*").over(self.whole)
