"""Built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<table>.parquet``. Queries that persist tables write them under their
``output_dir`` argument, which defaults to a new workspace under ``spark.checkpoint.dir``.

Queries that can be expressed in plain SQL have a reference ``.sql`` file of the same name in the same directory.
It targets DuckDB and is not optimized for speed; the tests compare the query's result against it.
"""
