"""Named queries over a directory of stored tables.

Each query is a function that takes `(spark, data_dir)` and returns a DataFrame. Where the result
can be expressed in plain SQL, a `<NAME>_SQL` constant next to the function provides a DuckDB
reference implementation. It favours simplicity over scalability, and the tests validate the query
against it.
"""
