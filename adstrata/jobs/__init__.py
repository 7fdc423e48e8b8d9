"""Batch jobs that write tables.

Each job takes a Spark session and the `source` of the raw tables, writes to a `target` folder and
returns the data it wrote. If `target` is omitted, it writes to a new folder under
`spark.checkpoint.dir`.
"""
