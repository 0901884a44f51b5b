"""Batch jobs, grouped by purpose.

Each job takes a SparkSession and the ``source`` directory of its input tables and returns a
DataFrame. Jobs that write also take a ``target`` warehouse; if it is omitted, they do a dry run in
scratch space. Where present, a ``.sql`` file of the same name holds the equivalent DuckDB query.
"""
