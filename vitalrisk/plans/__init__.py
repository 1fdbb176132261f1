"""Predefined queries and jobs over a directory of tables.

Each takes a SparkSession and the input directory, and returns a DataFrame. Jobs also write their
outputs to `output_dir`, or by default to a new directory under `spark.checkpoint.dir`; see
`sources.outputs` for how reruns overwrite them. Each `NAME_sql` module provides DuckDB SQL
equivalents of the queries in `NAME`, for use in tests.
"""
