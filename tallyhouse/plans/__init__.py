"""Warehouse batch jobs and reports, with one module per subject area.

Jobs take their inputs, period and target as arguments and return the rows they wrote. Functions
that take ``(spark, data_dir)`` run a job or report end to end from the raw tables, writing any
output to a new folder. Each subject's ``*_sql`` module provides equivalent queries in plain
DuckDB SQL.
"""
