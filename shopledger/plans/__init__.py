"""Named reports.

Each report is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns a lazy result.  Where a
report's result can be stated in plain SQL, the module also carries that
SQL as a constant (``<REPORT>_SQL``) written for DuckDB over views of the
same tables; the test suite runs both and compares them.
"""
