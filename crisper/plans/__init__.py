"""Pipeline jobs that load raw files into the star schema and produce reorders and alerts.

Every job takes a Spark session and a raw data directory as its first arguments and returns a
DataFrame. The output location is optional and defaults to a new directory under
`spark.checkpoint.dir`.
"""
