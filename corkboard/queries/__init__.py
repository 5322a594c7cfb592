"""Job entry points: functions that take ``(spark, data_dir)`` and return a DataFrame.

Jobs that write output use a scratch folder and return the data read back from it. Where a result
can be expressed in plain SQL, a ``*_SQL`` constant next to the function holds the equivalent DuckDB
query; the tests compare the two results.
"""
