"""dockflow: station availability analytics on Apache Spark.

Ingests bike-share station feeds (batch and Structured Streaming), keeps a
deduplicated, incrementally refreshed status table, a type 2 history of the
station catalog, point-in-time facts, hourly occupancy and station health
marts, dashboard queries and a data-quality suite — all as DataFrame
operators that Catalyst plans and distributes.
"""

__version__ = "0.1.0"
