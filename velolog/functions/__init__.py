"""Column expressions shared by the operators: line recognition, reading
extraction, profile decoding, calendar arithmetic and exact rounding.

Every function returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so the expressions stay inside whole-stage code generation.
"""
