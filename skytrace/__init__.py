"""skytrace: Spark-native flight telemetry analytics.

Decode aircraft position messages from a message log, keep their history,
summarise them in event-time windows, follow each flight's latest position,
normalise a live state-vector feed and add great-circle route geometry. Every
operator is a DataFrame-to-DataFrame function built from Spark SQL
expressions, so the same code serves batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
