"""Queries and jobs that apply the operators to the platform's tables.

Each subpackage has `queries`, functions of `(spark, data_dir)` that return one result, and most
have restartable jobs that write their stages to an output directory. A `.sql` file next to a query
computes the same result in DuckDB as an independent check.
"""
