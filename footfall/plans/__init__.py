"""Named queries over a directory of input tables. Each is a function of ``(spark, data_dir)``.

Queries that run a job write to scratch space and read the result back, so the inputs are never modified.
Each module has a companion ``<module>_sql`` with the equivalent DuckDB SQL, used as a reference in tests.
"""
