"""Built-in queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir`` and return the data
read back from it. To choose the location, call the job in :mod:`loadledger.plans` or
:mod:`loadledger.streaming` with your own store.
"""
