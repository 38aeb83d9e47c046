"""Date and time expressions. They never raise on invalid input and are independent of time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronopanel.functions.values import as_column

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Supported date formats, each as a regex and the capture group indices of the year, month and day.
DATE_FORMATS = {
    "day_first": (r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", (3, 2, 1)),
    "iso": (r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", (1, 2, 3)),
}


def is_valid_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Return true for a valid date in the years 1 to 9999, else false or null. Cheaper than constructing the date."""
    year = as_column(year)
    month = as_column(month)
    day = as_column(day)
    in_month = (day <= 28) | (
        day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    )
    return F.when(year.between(1, 9999) & month.between(1, 12) & (day >= 1), in_month)


def date_from_parts(
    year: Column | str, month: Column | str, day: Column | str
) -> Column:
    """Build a date from its year, month and day, or return null if the date is invalid."""
    return F.when(is_valid_date(year, month, day), F.make_date(year, month, day))


def hour_start(date: Column | str, hour: Column | str) -> Column:
    """Return the start of `hour` on `date` as a `timestamp_ntz`, or null if the hour is outside 0 to 23."""
    hour = as_column(hour)
    midnight = as_column(date).cast("timestamp_ntz")
    return F.when(hour.between(0, 23), midnight + hour * F.expr("INTERVAL 1 HOUR"))


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def to_epoch_days(timestamp: Column | str) -> Column:
    """Convert a `timestamp_ntz` to fractional days since the Unix epoch."""
    return (as_column(timestamp) - _epoch()).cast("decimal(20, 6)").cast(
        "double"
    ) / 86_400


def from_epoch_days(days: Column) -> Column:
    """Convert fractional days since the Unix epoch to a `timestamp_ntz`; the inverse of `to_epoch_days`."""
    return _epoch() + days * F.expr("INTERVAL 24 HOURS")


def parse_date(text: Column | str, date_format: str = "day_first") -> Column:
    """Parse `text` using one of `DATE_FORMATS`, returning null unless the entire string is a valid date."""
    pattern, groups = DATE_FORMATS[date_format]
    return date_from_parts(
        *[F.regexp_extract(text, pattern, group).try_cast("int") for group in groups]
    )


def split_date(text: Column | str, separator: str = "-") -> Column:
    """Split a year-first date string into a struct of year, month and day. Missing parts are null."""
    parts = [
        F.split_part(text, F.lit(separator), F.lit(position))
        .try_cast("int")
        .alias(name)
        for position, name in enumerate(("year", "month", "day"), start=1)
    ]
    return F.struct(*parts)


def is_year_month(text: Column | str) -> Column:
    """Check whether all of `text` is a valid yyyy-MM string."""
    return as_column(text).rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z")


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def date_text(date: Column | str) -> Column:
    """Format `date` as dd/MM/yyyy."""
    slash = F.lit("/")
    return F.concat(
        _zero_pad(F.dayofmonth(date), 2),
        slash,
        _zero_pad(F.month(date), 2),
        slash,
        year_key(date),
    )


def year_key(date: Column | str) -> Column:
    """Format `date` as a four-digit year."""
    return _zero_pad(F.year(date), 4)


def month_key(date: Column | str, separator: str = "") -> Column:
    """Format `date` as a four-digit year and two-digit month, joined by `separator`."""
    return F.concat(year_key(date), F.lit(separator), _zero_pad(F.month(date), 2))


def week_key(date: Column | str) -> Column:
    """Format `date` as its calendar year and two-digit ISO week, e.g. '201053' for 2010-01-01."""
    return F.concat(year_key(date), _zero_pad(F.weekofyear(date), 2))


def iso_year(date: Column | str) -> Column:
    """Return the ISO week-numbering year of `date`, e.g. 2009 for 2010-01-01."""
    return F.extract(F.lit("YEAROFWEEK"), date)


def week_to_date(year: Column | str, week: Column | str) -> Column:
    """Return the Sunday that ends the given week, where week 1 starts on the year's first Monday."""
    prev_year_end = F.date_sub(F.make_date(year, F.lit(1), F.lit(1)), 1)
    return F.date_add(F.next_day(prev_year_end, "Mon"), as_column(week) * 7 - 1)


def iso_week_end(year: Column | str, week: Column | str) -> Column:
    """Return the Sunday that ends the given week of an ISO year, where week 1 contains 4 January."""
    return F.date_add(
        F.next_day(F.make_date(year, F.lit(1), F.lit(3)), "Sun"),
        (as_column(week) - 1) * 7,
    )


def day_bucket(date: Column | str) -> Column:
    """Bucket the day of the month: 1 for days 1-5, 2 for days 6-10, up to 6 for days 26-31."""
    day = F.dayofmonth(date)
    return F.when(day == 31, 6).otherwise(F.ceil(day / 5).cast("int"))


def weekday_label(date: Column | str, *, fold_weekend: bool = False) -> Column:
    """Return a sortable weekday label, starting at '01. Monday'. `fold_weekend` maps weekends to Friday."""
    labels = F.lit(
        [f"{number:02d}. {name}" for number, name in enumerate(WEEKDAY_NAMES, start=1)]
    )
    weekday = F.weekday(date)
    if fold_weekend:
        friday = WEEKDAY_NAMES.index("Friday")
        weekday = F.when(weekday > friday, friday).otherwise(weekday)
    return F.get(labels, weekday)
