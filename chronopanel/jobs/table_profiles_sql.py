"""DuckDB reference query for `table_profiles`, built from one subquery per column."""

from chronopanel.sources.tables import ISSUED_FORECASTS, SITES

_TEXT_EXPR_BY_TYPE = {
    "double": "NULL",
    "timestamp_ntz": "strftime(x, '%Y-%m-%d %H:%M:%S.%f')",
}


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    value_expr, number_expr = (
        (f"if(isfinite({column}), {column}, NULL)", "x")
        if data_type == "double"
        else (column, "NULL")
    )
    return f"""(
        WITH cells AS (SELECT {value_expr} AS x FROM {table}),
        totals AS (SELECT count(x) AS n, count(*) - n AS n_missing, count(DISTINCT x) AS n_distinct FROM cells),
        places AS (
            SELECT x, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, x) AS frequent,
                row_number() OVER (ORDER BY x) AS smallest, row_number() OVER (ORDER BY x DESC) AS largest
            FROM cells WHERE x IS NOT NULL GROUP BY x
        ),
        lists AS (UNPIVOT places ON frequent, smallest, largest INTO NAME list_name VALUE place)
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS type_name, n, n_missing, n_distinct,
            coalesce(list_name, 'none') AS list_name, coalesce(place, 0)::INT AS place,
            {_TEXT_EXPR_BY_TYPE.get(data_type, "x")}::VARCHAR AS value_text, {number_expr}::DOUBLE AS value_number,
            coalesce(n_rows, 0) AS n_rows
        FROM totals LEFT JOIN lists ON place <= 10
    )"""


TYPED_TABLE_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table.name, *field.split())
    for table in (ISSUED_FORECASTS, SITES)
    for field in table.ddl.split(",")
)
