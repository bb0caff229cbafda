"""Intermediate results as written tables.

A table written to the shared folder cuts the lineage: a lost executor costs
the tasks it ran, never the stages before the table, and a result used twice
is computed once. What is no longer needed leaves the disk at once: the shuffle
files behind a table when it is written, and a table when its job releases it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from skytrace.session import fresh_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The folders written by this process, by the table read from them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run within it delete their shuffle files when they end.

    Otherwise these stay until the driver happens to collect its garbage.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write `df` as Parquet under the session's shared folder and return the written table."""
    path = fresh_folder(df.sparkSession, purpose)
    with shuffles_freed(df.sparkSession):
        df.write.option("compression", compression).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that `stored` returned. Nothing that is still to run may read them."""
    for table in tables:
        spark, path = table.sparkSession, _folders.pop(table)
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
