"""Test data for a small monitoring network in which nearly every site covers a different edge case.

All data is synthetic, including the deliberately corrupted upload lines.
"""

from datetime import date, datetime, timedelta
from itertools import count, product
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from chronopanel.sources import tables

ORDINARY, STUCK, ONE_DAY, UNDATED, DEAD, STRAIGHT, LATE, CROSSING_ZERO, NO_COUNTRY = (
    range(1, 10)
)
END_DATE = date(2015, 12, 31)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, table: tables.Table, rows: list[dict]) -> None:
    """Write `rows` as a Parquet file with the schema of `table`; missing columns are null."""
    fields = [column.split() for column in table.ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def _days(n_days: int) -> list[date]:
    return [END_DATE - timedelta(offset) for offset in reversed(range(n_days))]


def _generate_measures(rng: np.random.Generator, day: date, fault_rate: float) -> dict:
    seasonality = np.sin(2 * np.pi * day.toordinal() / 365.25)
    wind = rng.gamma(4, 3)
    level = np.exp(
        4
        + 0.4 * seasonality
        - 0.02 * wind
        + 0.1 * (day.weekday() < 5)
        + rng.normal(0, 0.2)
    )
    values = {
        **{
            sensor: round(level * rng.uniform(0.9, 1.1), 2) for sensor in tables.SENSORS
        },
        "dew_point": float(round(8 * seasonality + rng.normal(0, 3))),
        "humidity": round(55 + 15 * seasonality + rng.normal(0, 8), 1),
        "pressure": float(round(rng.normal(1013, 8))),
        "temperature": round(12 - 10 * seasonality + rng.normal(0, 2), 1),
        "wind_speed": round(wind, 2),
        "precip": round(max(rng.normal(-1, 2), 0.0), 1),
        "precip_cum": round(max(rng.normal(-1, 3), 0.0), 1),
    }
    for name in values:
        if rng.random() < fault_rate:
            fault_codes = [tables.FAULT_CODE] if name.startswith("precip") else []
            faults = [None, nan, inf, -inf, *fault_codes]
            values[name] = faults[rng.integers(len(faults))]
    return {"season": (day.month - 3) % 12 // 3 + 1, **values}


def _generate_daily_rows(rng: np.random.Generator) -> list[dict]:
    def make_row(site: int, day: date, fault_rate: float = 0.03, **overrides) -> dict:
        return {
            "site_id": site,
            "obs_date": day,
            **_generate_measures(rng, day, fault_rate),
            **overrides,
        }

    ordinary_rows = [
        make_row(ORDINARY, day)
        for day in _days(2191)
        if rng.random() > 0.02 or day.day in (1, 31)
    ]
    signed_values = [0.0, -0.0, -1.0, 1.0, -2.5, None, 4.0, 7.5, -1.0, 3.0]
    return [
        *ordinary_rows,
        *ordinary_rows[100:130],
        *[make_row(ORDINARY, day) for day in _days(40)],
        make_row(ORDINARY, END_DATE, obs_date=None),
        *[
            make_row(STUCK, day, pm_centre=12.5, wind_speed=3.0, precip=0.0)
            for day in _days(800) * 2
        ],
        make_row(ONE_DAY, date(2012, 2, 29), fault_rate=0),
        make_row(UNDATED, END_DATE, obs_date=None, pm_centre=0.0),
        *[
            make_row(DEAD, day, pm_centre=nan if day.day % 2 else None, humidity=None)
            for day in _days(70)
        ],
        *[
            make_row(STRAIGHT, day, pm_centre=1.0 + i)
            for i, day in enumerate(_days(420))
            if i % 3 == 0
        ],
        *[make_row(LATE, day) for day in _days(28)],
        *[
            make_row(CROSSING_ZERO, day, pm_centre=signed_values[rng.integers(10)])
            for day in _days(760)[:-50]
        ],
        *[make_row(CROSSING_ZERO, day, pm_centre=0.0) for day in _days(16)],
        *[
            make_row(NO_COUNTRY, day, precip=0.0, precip_cum=0.0)
            for day in _days(1150)
            if day.month != 7
        ],
    ]


def _generate_hourly_rows(
    rng: np.random.Generator, daily_rows: list[dict]
) -> list[dict]:
    ids = count(1)

    def make_reading(row: dict, **overrides) -> dict:
        day = row["obs_date"]
        time_parts = (
            {"obs_year": day.year, "obs_month": day.month, "obs_day": day.day}
            if day
            else {}
        )
        received_at = datetime.combine(
            day or END_DATE, datetime.min.time()
        ) + timedelta(rng.exponential(20))
        time_parts["obs_hour"] = int(rng.integers(24))
        return {
            **row,
            **time_parts,
            "reading_id": next(ids),
            "device_id": 1,
            "received_at": received_at,
            **overrides,
        }

    invalid_times = [
        {"obs_month": 2, "obs_day": 30},
        {"obs_year": 2011, "obs_month": 2, "obs_day": 29},
        {"obs_month": 13},
        {"obs_day": 0},
        {"obs_day": 2**31 - 1},
        {"obs_year": None},
        {"obs_year": -(2**31)},
        {"obs_hour": 24},
        {"obs_hour": -1},
        {"obs_hour": None},
        {"obs_hour": 2**31 - 1, "season": -(2**31)},
    ]
    null_sensors = dict.fromkeys(tables.SENSORS)
    readings = [
        *[make_reading(row) for row in daily_rows],
        *[make_reading(daily_rows[500], **time_parts) for time_parts in invalid_times],
        *[
            make_reading(row, obs_hour=5, device_id=2)
            for row in daily_rows[600:640] * 3
        ],
        *[make_reading(row, **null_sensors) for row in daily_rows[700:705]],
    ]
    return [*readings, *readings[::50], *readings[:1] * 20]


def _generate_upload_rows() -> list[dict]:
    valid_line = "2015-12-01;4;1;2;3;44.5;-5;60;7;8;0.0;0"
    invalid_dates = ["2015-02-30", "2015-12-1", "01/12/2015", "NA", '" 2015-12-01"']
    invalid_numbers = [
        "44,5",
        "4e1",
        "+4",
        ".5",
        "5.",
        "na",
        "4 4",
        '"4',
        '""4""',
        "\t4",
        "\N{ARABIC-INDIC DIGIT FOUR}",
    ]
    texts = [
        "obs_date;season;" + ";".join(tables.DAILY_MEASURES),
        valid_line,
        valid_line.replace("44.5", "45.5"),
        ' "2015-12-02" ;"4";NA;"NA";"";  ;-0;007;7.25;8;0;0\r',
        "2016-01-01;;;;;;;;;;;",
        None,
        "",
        valid_line + ";",
        valid_line.rpartition(";")[0],
        "\ufeff" + valid_line,
        *[valid_line.replace("2015-12-01", text) for text in invalid_dates],
        *[valid_line.replace("44.5", text) for text in invalid_numbers],
        *[valid_line.replace(";4;", text) for text in (";44;", ";-4;", ";4.0;")],
        valid_line + "\n",
    ]
    ids = count(1)
    uploads = [
        (ORDINARY, 2, texts),
        (ORDINARY, 1, [texts[0], valid_line.replace("44.5", "1")]),
        (77, 1, texts[:4]),
    ]
    return [
        {
            "line_id": next(ids),
            "file_id": file_id,
            "site_id": site,
            "line_no": line_no,
            "line_text": text,
            "uploaded_at": datetime(2016, 1, day),
        }
        for file_id, (site, day, lines) in enumerate(uploads)
        for line_no, text in enumerate(lines, start=1)
    ]


def _generate_forecast_rows(rng: np.random.Generator) -> list[dict]:
    ids = count(1)

    def make_forecast(
        site: int, model: str, cutoff: date, lead: int, hour: int = 6, **overrides
    ) -> dict:
        yhat = round(rng.normal(40, 15), 3)
        return {
            "forecast_id": next(ids),
            "site_id": site,
            "model_type": model,
            "cutoff_date": cutoff,
            "target_date": cutoff + timedelta(lead),
            "yhat": yhat,
            "yhat_lower": yhat - 10,
            "yhat_upper": yhat + 10,
            "issued_at": datetime(cutoff.year, cutoff.month, cutoff.day, hour),
            **overrides,
        }

    cutoffs = _days(36)
    site_models = product((ORDINARY, CROSSING_ZERO), ("Arima", "net"))
    grid = [(cutoff, lead) for cutoff in cutoffs for lead in (1, 3)]
    return [
        *[
            make_forecast(site, model, *case)
            for site, model in site_models
            for case in grid
        ],
        *[make_forecast(ORDINARY, "ARIMA", *case) for case in grid[::5]],
        *[make_forecast(ORDINARY, "arima", *case, hour=5) for case in grid[::7]],
        *[
            make_forecast(ORDINARY, "NET", *case, hour=9, yhat=invalid)
            for case, invalid in zip(grid, (nan, None, inf))
        ],
        *[
            make_forecast(
                STUCK, "net", *case, yhat=13.6, yhat_lower=None, yhat_upper=inf
            )
            for case in grid[:12]
        ],
        *[
            make_forecast(LATE, model, *grid[40], yhat=30.0)
            for model in ("", "007", "a/b=c ", "é%20+")
        ],
        make_forecast(ORDINARY, "net", cutoffs[0], 1, target_date=None),
        make_forecast(DEAD, "only undated", cutoffs[-1], 1, target_date=None),
        make_forecast(99, "net", cutoffs[3], 2),
    ]


def _generate_monthly_rows(rng: np.random.Generator) -> list[dict]:
    def make_route_rows(name: str, counts) -> list[dict]:
        months = (f"{2004 + (i + 2) // 12}-{(i + 2) % 12 + 1:02d}" for i in count())
        return [
            {"route_name": name, "month_text": month, "passengers": n}
            for n, month in zip(counts, months)
        ]

    def make_seasonal_counts(length: int) -> list[int]:
        log_counts = (
            7
            + rng.normal(0.005, 0.03, length).cumsum()
            + 0.2 * np.sin(np.arange(length) * np.pi / 6)
        )
        return np.exp(log_counts + rng.normal(0, 0.02, length)).astype(int).tolist()

    malformed_months = [
        "2010-13",
        "2010/03",
        " 2010-03",
        "2010-03\n",
        "2010-3",
        "total",
        None,
    ]
    return [
        *make_route_rows("Ñorth / #1", make_seasonal_counts(140)),
        *make_route_rows("Ñorth / #1", [None, 900, 901]),
        *[
            row
            for row in make_route_rows("ñorth / #1", make_seasonal_counts(90))
            if rng.random() > 0.1
        ],
        *make_route_rows("flat", [50] * 60),
        *make_route_rows("straight", range(10, 610, 10)),
        *make_route_rows("with zero", [0, *make_seasonal_counts(59)]),
        *make_route_rows("two years", make_seasonal_counts(24)),
        *make_route_rows("just longer", make_seasonal_counts(25)),
        *make_route_rows("one month", [5]),
        *make_route_rows("no counts", [None] * 3),
        *[
            {"route_name": "flat", "month_text": text, "passengers": 1}
            for text in malformed_months
        ],
    ]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all eight tables to `output_dir`, with their rows in random order."""
    rng = np.random.default_rng(7)
    daily_rows = _generate_daily_rows(rng)
    countries = {
        ORDINARY: "XA",
        STUCK: "XA",
        CROSSING_ZERO: "xa",
        LATE: "XB",
        NO_COUNTRY: None,
        50: "XA",
    }
    holidays = [
        ("XA", 12, 25, "Midwinter"),
        ("XA", 12, 25, "Émile's day"),
        ("XA", 5, 1, "Labour"),
        ("XB", 12, 26, "Rest"),
    ]
    interventions = [
        (ORDINARY, " Step ", date(2012, 6, 1)),
        (ORDINARY, "STEP", date(2012, 6, 1)),
        (ORDINARY, "step", date(2014, 3, 15)),
        (ORDINARY, "step", END_DATE),
        (ORDINARY, "impulse", date(2013, 1, 1)),
        (ORDINARY, "audit", date(2013, 1, 1)),
        (LATE, "step", date(2001, 1, 1)),
        (LATE, "step", None),
        (LATE, None, END_DATE),
        (UNDATED, "step", END_DATE),
    ]
    rows_by_table = {
        tables.DAILY_READINGS: daily_rows,
        tables.HOURLY_READINGS: _generate_hourly_rows(rng, daily_rows),
        tables.UPLOAD_LINES: _generate_upload_rows(),
        tables.ISSUED_FORECASTS: _generate_forecast_rows(rng),
        tables.MONTHLY_COUNTS: _generate_monthly_rows(rng),
        tables.SITES: [
            {"site_id": site, "country_code": code} for site, code in countries.items()
        ],
        tables.HOLIDAY_DATES: [
            {
                "country_code": code,
                "holiday_date": date(year, month, day),
                "holiday_name": name,
            }
            for year in [*range(2010, 2017), 2015]
            for code, month, day, name in holidays
        ],
        tables.INTERVENTIONS: [
            {
                "intervention_id": intervention_id,
                "site_id": site,
                "effect_kind": kind,
                "start_date": start,
            }
            for intervention_id, (site, kind, start) in enumerate(interventions)
        ],
    }
    for table, rows in rows_by_table.items():
        write_rows(
            output_dir / f"{table.name}.parquet",
            table,
            [rows[i] for i in rng.permutation(len(rows))],
        )
