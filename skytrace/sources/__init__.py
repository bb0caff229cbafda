"""Where data comes from: stored tables, the message log and the live-feed landing area."""

from skytrace.sources.log import kafka_source, position_log_stream, read_position_log
from skytrace.sources.tables import read_table

__all__ = [
    "kafka_source",
    "position_log_stream",
    "read_position_log",
    "read_table",
]
