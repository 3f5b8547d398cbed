"""lakeworks: lakehouse data jobs written as Spark DataFrame and Structured Streaming code.

Each job is a function over DataFrames; the ``plans`` package wires them into
named jobs that read a folder of Parquet tables and return a lazy DataFrame.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
