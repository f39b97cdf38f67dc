"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module's companion ``*_sql.py`` defines the exact expected results
in DuckDB SQL, and the tests compare the job output against those reference queries.
"""
