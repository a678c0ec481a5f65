"""Ready-to-run queries over a directory of patient and employee tables.

Every public query function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that publish
tables write to a new location in the session's shared directory; to choose the location, call the
underlying job directly. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which
the tests use as the reference implementation.
"""
