"""End-to-end jobs over the passenger survey tables.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads the
Parquet tables in ``data_dir`` and returns its result lazily where it can.
"""
