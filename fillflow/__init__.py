"""Broker fill analytics on Spark.

Loads trade executions ("fills") from stored API pages, bulk fill records and
exported CSV lines, normalises their times from Chicago to New York, merges
split fills, keeps a store partitioned by day, and rebuilds every flat-to-flat
round trip with its direction, size, prices and profit after fees.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so callers can chain them with ``DataFrame.transform``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
