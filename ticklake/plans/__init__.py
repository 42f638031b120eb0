"""Named queries over a snapshot directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write data use a new lake in scratch space and return the result read back from it. Where possible,
each query has an independent DuckDB reference SQL statement, and the tests compare the two results.
"""
