"""Exact, type-preserving column profiles for any flat table.

Value counts for all columns are computed in a single pass. Each count row has one slot per data type in the table, and
only the slot for the source column's type is populated, so ids keep all 64 bits and dates and strings keep their sort
order. Counts are pre-aggregated on the map side and each task emits only its local top N for each list, so a column's
values are never all shuffled to a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from chronopanel.functions.values import finite
from chronopanel.session import create_small_dataframe
from chronopanel.sources.storage import materialize

# Up to this limit, Spark applies a row_number filter within each task, before the window's shuffle.
MAX_TOP_VALUES = 1000

_FLOAT_TYPES = ("float", "double")


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position so that arbitrary column names are safe to use. Reject nested types."""
    nested_types = (ArrayType, MapType, StructType, VariantType)
    if nested_cols := [
        field.name for field in df.schema if isinstance(field.dataType, nested_types)
    ]:
        raise ValueError(
            f"only flat tables can be profiled; flatten or drop {', '.join(nested_cols)}"
        )
    return df.toDF(*[f"_{idx}" for idx in range(len(df.columns))])


def _as_text(value: Column, dtype: str) -> Column:
    text = F.hex(value) if dtype == "binary" else value.cast("string")
    if not dtype.startswith("timestamp"):
        return text
    # Pad manually: a format pattern would convert a TIMESTAMP_NTZ value through the session time zone.
    seconds, fraction = (F.split_part(text, F.lit("."), F.lit(part)) for part in (1, 2))
    return F.concat(seconds, F.lit("."), F.rpad(fraction, 6, "0"))


def _value_counts(df: DataFrame, slots: dict[str, str]) -> DataFrame:
    """Count `n_rows` per `_column` and value. A value is stored in its type's slot; all slots are null if missing."""

    def build_cell(idx: int, name: str, col_dtype: str) -> Column:
        value = finite(name) if col_dtype in _FLOAT_TYPES else F.col(name)
        fields = [
            (value if dtype == col_dtype else F.lit(None)).cast(dtype).alias(slot)
            for dtype, slot in slots.items()
        ]
        return F.struct(
            F.lit(idx).alias("_column"), value.isNotNull().alias("_has_value"), *fields
        )

    cells = df.select(
        F.inline(
            F.array(*[build_cell(idx, *column) for idx, column in enumerate(df.dtypes)])
        )
    )
    return cells.groupBy(cells.columns).agg(F.count("*").alias("n_rows"))


def typed_profile(df: DataFrame, places: int = 10) -> DataFrame:
    """Return each column's top `places` 'frequent', 'smallest' and 'largest' values, along with its summary counts.

    The summary counts are `n_missing` (null, NaN or infinite), `n` (non-missing rows) and `n_distinct` (distinct
    non-missing values). Each row has a `list_name`, a 1-based rank in `place`, and the value's frequency in `n_rows`.
    Frequency ties are broken by ascending value. Floating-point values are returned in `value_number`, with -0
    normalised to 0. All others are returned in `value_text`, with timestamps at microsecond precision and binary
    values in hexadecimal. A column with no non-missing values produces a single row with `list_name` 'none'.
    """
    if not 0 < places <= MAX_TOP_VALUES:
        raise ValueError(f"places must be from 1 to {MAX_TOP_VALUES}")
    slots = {
        dtype: f"_slot{idx}"
        for idx, dtype in enumerate(dict.fromkeys(dtype for _, dtype in df.dtypes))
    }
    counts = materialize(_value_counts(_rename_columns_by_position(df), slots))
    has_value = F.col("_has_value")
    totals = counts.groupBy("_column").agg(
        F.sum(F.when(has_value, F.col("n_rows"))).alias("n"),
        F.sum(F.when(~has_value, F.col("n_rows"))).alias("n_missing"),
        F.count_if(has_value).alias("n_distinct"),
    )

    def get_top_n(list_name: str, *order_by: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("_column").orderBy(*order_by))
        top_df = (
            counts.filter(has_value)
            .withColumn("place", rank)
            .filter(F.col("place") <= places)
        )
        return top_df.withColumn("list_name", F.lit(list_name))

    asc = slots.values()
    desc = map(F.desc, slots.values())
    top_dfs = (
        get_top_n("frequent", F.desc("n_rows"), *asc),
        get_top_n("smallest", *asc),
        get_top_n("largest", *desc),
    )
    text_cols = [
        _as_text(F.col(slot), dtype)
        for dtype, slot in slots.items()
        if dtype not in _FLOAT_TYPES
    ]
    float_cols = [slot for dtype, slot in slots.items() if dtype in _FLOAT_TYPES]
    column_metadata = [(idx, *column) for idx, column in enumerate(df.dtypes)]
    return (
        create_small_dataframe(
            df.sparkSession,
            column_metadata,
            "_column int, column_name string, type_name string",
        )
        .join(totals, "_column", "left")
        .join(reduce(DataFrame.union, top_dfs), "_column", "left")
        .fillna(
            {
                "list_name": "none",
                **dict.fromkeys(["n", "n_missing", "n_distinct", "place", "n_rows"], 0),
            }
        )
        .select(
            *(
                "column_name",
                "type_name",
                "n",
                "n_missing",
                "n_distinct",
                "list_name",
                "place",
            ),
            F.coalesce(*text_cols, F.lit(None).cast("string")).alias("value_text"),
            F.coalesce(*float_cols, F.lit(None).cast("double")).alias("value_number"),
            "n_rows",
        )
    )


def row_counts(df: DataFrame) -> DataFrame:
    """Return one row with the total `n_rows` and `n_duplicate_rows`, the number that deduplication would remove."""
    renamed_df = _rename_columns_by_position(df)
    n_rows = F.coalesce(F.sum("count"), F.lit(0))
    counts = renamed_df.groupBy(renamed_df.columns).count()
    return counts.agg(
        n_rows.alias("n_rows"), (n_rows - F.count("*")).alias("n_duplicate_rows")
    )
