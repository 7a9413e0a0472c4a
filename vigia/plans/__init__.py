"""Jobs of the monitor, as DataFrame plans.

Each module holds the table-level logic of one area and the named jobs that
run it over a folder of input tables; a job takes ``(spark, root)`` and
returns a DataFrame.
"""
