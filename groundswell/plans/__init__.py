"""End-to-end jobs over a directory of tables, each a function taking `(spark, data_dir)`.

Jobs that write data accept an `output` directory, which defaults to the shared workspace.
Streaming jobs replay their input table in arrival order. The `sql` module next to the jobs holds
DuckDB reference queries that the tests use to verify results.
"""
