"""meterline: mobile-network usage analytics on Apache Spark.

A speed layer turns the antenna usage topic into one-minute byte totals per
antenna, device and app and lands every record in an hour-partitioned Parquet
lake; a batch layer joins each lake hour to the user store, writes hourly
totals per antenna, email and app, reports users over their hourly quota and
archives the hour. Every job is a DataFrame plan that Spark optimises and
distributes; the modules are:

- ``functions``: column expressions (message decoding, UTC time buckets).
- ``sources``: the broker topic, tables, the lake and the serving store.
- ``operators``: DataFrame -> DataFrame steps (join, metrics, quota, checks).
- ``plans``: the batch layer and the ready-to-run jobs over a table folder.
- ``streaming``: the Structured Streaming speed layer and its replay.
"""

__version__ = "0.1.0"
