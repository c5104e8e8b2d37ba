"""Ride event analytics on Spark.

Ride events arrive as JSON messages on a topic (or as landed JSON lines), are
ingested with Structured Streaming into an append-only bronze table, cleaned
into silver, and summarised into gold tables: hourly revenue, driver
statistics and daily status counts, plus passenger statistics and hourly
revenue by status.  Every operator is a DataFrame or Column
function built from Spark's public API, so batch and streaming inputs share
the same transforms and Catalyst plans the work.
"""

__version__ = "0.1.0"
