"""Named queries. Each runs an analysis or job on a data directory as ``query(spark, data_dir)``.

Where a result can be specified exactly, a ``<NAME>_SQL`` constant next to the query holds a simple
DuckDB reference query over views named after the tables. Tests compare the two results.
"""
