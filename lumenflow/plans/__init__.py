"""Named jobs over the input tables.

Each function takes ``(spark, root)``, where ``root`` is the folder holding
one Parquet folder per input table, and returns a DataFrame. Parameters such
as the run instant are keyword arguments with the scheduled defaults.
"""
