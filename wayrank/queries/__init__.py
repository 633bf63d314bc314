"""Named queries. Each takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet`` per table.

The matching ``*_sql`` modules provide DuckDB reference implementations that the tests compare results against.
"""
