"""Predefined queries: each runs one job or report on a directory of tables and returns its result.

Every query is a function of ``(spark, data_dir)``. Where the result can be expressed in plain SQL, a constant
next to the function holds the DuckDB equivalent, over views named after the tables; the tests compare the two.
"""
