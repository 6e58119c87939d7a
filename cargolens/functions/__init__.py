"""Column expressions shared by the operators.

Most helpers accept a column name or SQL expression and build a single SQL expression. PySpark
makes several JVM calls per Column operation, which adds up to seconds of planning time on wide
tables like these.
"""
