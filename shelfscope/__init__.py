"""Browse, cluster and analyze trends in a game store's catalog with Apache Spark.

* ``functions``: column expressions.
* ``sources``: readers and writers for CSV, Parquet, saved results and saved models.
* ``operators``: DataFrame transformations.
* ``plans``: batch jobs over a directory of tables.
* ``streaming``: streaming jobs that update results incrementally.
"""
