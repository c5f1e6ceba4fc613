"""logloom: log analytics on Spark DataFrames, Spark SQL and Structured Streaming.

The package turns raw delimited logs and message-bus records into typed tables
and computes word frequencies, URL rankings, cell-station dwell times, IP range
geolocation, game KPIs and sliding-window abuse detection.  Every job is a
composition of DataFrame operators, so the same code runs on a laptop and on a
cluster; reading and writing stay at the edges (``sources`` and ``sinks``).
"""

__version__ = "0.1.0"
