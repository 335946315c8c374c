"""Predefined queries over a directory of recorded tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries expressible in SQL have an
equivalent DuckDB statement, `<QUERY_NAME>_SQL`, in the same module, and the tests compare the two.
"""
