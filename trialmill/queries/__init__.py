"""Predefined queries. Each takes a SparkSession and a study folder, and returns a DataFrame.

Queries that also write files accept an ``output`` folder. If it is omitted, they write to a new
folder under ``spark.checkpoint.dir`` that exists for the lifetime of the application.

Most queries have a DuckDB reference implementation, ``<name>.sql``, next to their source. It shares
no code with the query, and the tests compare the two results.
"""
