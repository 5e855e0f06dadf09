"""quarry: Spark-native analytics jobs for retail, payments, text, logs, graphs and streams.

Every job is a function from DataFrames to a DataFrame built only from Spark's
built-in operators, so Catalyst sees the whole plan down to the Parquet scan.
Readers and writers sit at the edges (``quarry.sources``), reusable column
expressions in ``quarry.functions``, generic relational building blocks in
``quarry.operators``, the domain jobs in ``quarry.plans``, Structured
Streaming jobs in ``quarry.streaming`` and ready-to-run entry points that take
a Spark session and a folder of tables in ``quarry.jobs``.
"""

__version__ = "0.1.0"
