"""airtrail: aircraft position telemetry on Apache Spark.

Decodes raw position reports and API poll responses, keeps an aircraft
dimension and a latest-position table current through set-based upserts,
checks keys and constraints, and builds flight sessions with thinned routes,
in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
