"""Copies of the flight history laid out for the way they are read.

By place: rows that lie close together share files and row groups, so a query
for an area skips most of them. By flight: each flight id's rows lie in one
bucket, so picking a row per flight needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.operators.latest import in_box

#: Bits of each coordinate on the curve: cells of about 600 m.
BITS = 16


def _spread(n: Column) -> Column:
    """The bits of a 16-bit number, each followed by a zero."""
    for step, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        n = n.bitwiseOR(F.shiftleft(n, step)).bitwiseAND(F.lit(mask))
    return n


def place_on_curve(latitude: str, longitude: str) -> Column:
    """Number of a position's cell along a Z-order curve; NULL for a missing or impossible one.

    Latitude and longitude take turns with their bits, so cells with close
    numbers mostly lie close together.
    """
    def cell(column: str, most: float) -> Column:
        share = (F.col(column) + most) / (2 * most)
        return F.when(share.between(0, 1), F.least(F.floor(share * 2**BITS), F.lit(2**BITS - 1)).cast("long"))

    return _spread(cell(latitude, 90.0)).bitwiseOR(F.shiftleft(_spread(cell(longitude, 180.0)), 1))


def write_by_place(history: DataFrame, path: str, row_group_bytes: int = 16 << 20) -> None:
    """Write `history` to a new folder in the order of the curve, in small row groups.

    Reports from one spot are ordered by time, so a busy spot is split between
    tasks like any other stretch of the curve.
    """
    placed = history.withColumn("_place", place_on_curve("latitude", "longitude"))
    ordered = placed.repartitionByRange("_place", "event_time").sortWithinPartitions("_place", "event_time")
    ordered.drop("_place").write.option("parquet.block.size", row_group_bytes).parquet(path)


def read_area(spark: SparkSession, path: str, lamin: float, lomin: float, lamax: float, lomax: float) -> DataFrame:
    """Rows inside a box, edges included, from a history written by `write_by_place`.

    The filter reaches the scan, which skips row groups that lie outside.
    """
    return in_box(spark.read.parquet(path), lamin, lomin, lamax, lomax)


def write_by_flight(history: DataFrame, table: str, path: str, buckets: int = 64) -> None:
    """Write `history` as the table `table`, bucketed by flight id, with its files in the new folder `path`.

    Jobs that group or join by flight_id, such as latest_stored_positions, then
    read it without a shuffle. One task reads each bucket, so this pays off while
    no flight id holds a large share of all rows.
    """
    clustered = history.hint("rebalance", "flight_id")
    clustered.write.bucketBy(buckets, "flight_id").option("path", path).format("parquet").saveAsTable(table)
