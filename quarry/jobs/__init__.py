"""Ready-to-run jobs: ``(spark, folder) -> DataFrame``, reading the raw tables from a folder of Parquet files.

Modules by domain: ``retail``, ``products``, ``payments``, ``people``, ``ratings``, ``weather``,
``graph``, ``text`` (text files and logs), ``storage`` (round trips) and ``streams`` (the log table
replayed as a stream). Jobs that save output write to new folders under ``spark.checkpoint.dir``.
"""
