"""vigia: budget snapshot monitoring on Apache Spark.

The library turns landed responses of a public budget service into typed
snapshots, compares each snapshot with the one before it, traces commitments
to settlements and payables, and prepares change digests and notification
messages.  Every job is a DataFrame plan: scans, projections, joins,
aggregations and Structured Streaming, with Python only at the edges.
"""

__version__ = "0.1.0"
