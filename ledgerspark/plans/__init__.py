"""Batch job definitions.

A job is a function ``job(spark, data_dir, *, options)`` that reads the input tables in ``data_dir`` and
returns its result as a DataFrame. Jobs that write data also accept an ``output`` or ``warehouse`` folder,
which defaults to a new folder under ``spark.checkpoint.dir``.
"""
