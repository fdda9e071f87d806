"""Read-only reports: dashboard data, sales analyses and spoilage risk metrics.

Functions that take DataFrames implement the transformations. Functions that take a SparkSession
and a raw data directory are entry points that call them with the cleaned inputs.
"""
