"""Predefined queries. Each takes a SparkSession and the directory of the input tables.

A query computes its result from those tables alone. Jobs that write data run in a temporary
workspace, so a query never touches a production warehouse. Queries that can be expressed in SQL
have an equivalent in `sql/<query name>.sql`.
"""
