"""Jobs: each takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result as a DataFrame.

Where a job's result can be stated in SQL, the module keeps that statement as
a ``*_SQL`` constant (DuckDB dialect, tables as views under their names); the
tests run both and compare.
"""
