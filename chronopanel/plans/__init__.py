"""Read-only queries over the monitoring network data. Each takes `(spark, data_dir)` and returns a DataFrame.

For a module `x`, the companion module `x_sql` provides DuckDB SQL reference implementations of the queries
that can be expressed in SQL. The tests compare the results of the two.
"""
