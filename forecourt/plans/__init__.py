"""Runnable jobs and queries that read validated tables, apply operators, and publish or return the result.

A query takes `(spark, data_dir)`, where `data_dir` contains one `<table>.parquet` per input table.
Any data it writes goes to the caller's directory or destination, or to scratch space if none is given.
"""

from datetime import date

# Default run date, fixed so that results never depend on the system clock.
RUN_DATE = date(2018, 9, 18)
