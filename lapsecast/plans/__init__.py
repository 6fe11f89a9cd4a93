"""Jobs that read source tables from a data directory, apply operators and write the results.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write files also accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each job module has a
companion ``*_sql`` module with a reference implementation in plain DuckDB SQL, and the tests compare the two.
"""
