"""Built-in queries over a directory of forum tables stored as `<name>.parquet`.

Each query takes `(spark, data_dir)`, passes the tables to the library's jobs and reports, and
returns a DataFrame. Queries that depend on keywords or dates also take a `campaign`. Any data a
query persists is written to a new directory under `spark.checkpoint.dir`. The `.sql` file with the
same name next to a query is an independent reference implementation in DuckDB SQL; the tests
compare the two results.
"""
