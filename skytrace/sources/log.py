"""The position message log: a Kafka topic, or its records landed as Parquet.

Both shapes give the same columns, so every downstream operator works on
either: log_partition int, log_offset bigint, log_time timestamp, value binary.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.sources.tables import read_table

LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_offset", T.LongType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def read_position_log(spark: SparkSession, tables_dir: str, name: str = "position_log") -> DataFrame:
    """Batch read of the landed log table."""
    return read_table(spark, tables_dir, name)


def position_log_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read landed log files as a stream. New files are picked up on each trigger.

    `path` may be a folder or a glob of Parquet files with the log columns.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(as_stream_path(path))


def as_stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The stream source watches folders or globs; a single landed file such as
    `<dir>/position_log.parquet` is turned into a glob matching only itself.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


#: What the Kafka connector takes for a partition's first offset.
_FIRST = -2


def kafka_source(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str | dict | None = None,
    streaming: bool = True,
    partitions: int = 3,
) -> DataFrame:
    """Subscribe to the position topic, or read what it holds now.

    `starting_offsets` is 'earliest', 'latest' or a mapping {partition: offset},
    by default 'latest' for a stream and 'earliest' for a table; a stream that
    has a checkpoint goes on from there instead. The connector wants every one
    of the topic's `partitions` named, so those missing from a mapping start at
    their first offset. Needs the spark-sql-kafka connector on the classpath.
    """
    if isinstance(starting_offsets, dict):
        named = {int(p): int(o) for p, o in starting_offsets.items()}
        starting = json.dumps({topic: {str(p): named.get(p, _FIRST) for p in sorted({*named, *range(partitions)})}})
    else:
        starting = starting_offsets or ("latest" if streaming else "earliest")
        if starting == "latest" and not streaming:
            raise ValueError("a table of the topic can't start at its latest offset")
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").alias("log_partition"),
        F.col("timestamp").alias("log_time"),
        F.col("value"),
    )


def from_offsets(log: DataFrame, starts: dict | None) -> DataFrame:
    """Records at or after a starting offset per log partition.

    A partition without an entry starts at its smallest offset. On a table the
    predicate reaches the Parquet scan; on a stream it filters each batch, so
    every query built on the same source starts from the same offsets.
    """
    if not starts:
        return log
    keep = ~F.col("log_partition").isin([int(p) for p in starts])
    for part, first in starts.items():
        keep = keep | ((F.col("log_partition") == F.lit(int(part))) & (F.col("log_offset") >= F.lit(int(first))))
    return log.filter(keep)
