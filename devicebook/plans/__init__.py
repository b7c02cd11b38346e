"""Named jobs over a directory of Parquet tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs never modify the input directory: writes go to a new scratch namespace, using a copy of the data if needed.
To maintain your own tables, call the underlying functions directly.

Most modules have a companion `_sql` module with equivalent DuckDB queries, used as references in the tests.
"""
