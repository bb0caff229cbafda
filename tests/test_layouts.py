"""History laid out by place and by flight."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from compare import diff
from skytrace.sinks.layouts import place_on_curve

AREA = (18.0, 72.0, 21.0, 75.0)


def test_places_on_the_curve(spark):
    rows = [(-90.0, -180.0, 0), (90.0, 180.0, 2**32 - 1), (-90.0, 180.0, 0xAAAAAAAA), (90.0, -180.0, 0x55555555), (91.0, 0.0, None), (None, 0.0, None)]
    made = spark.createDataFrame(rows, "latitude double, longitude double, want long")
    assert all(r.want == r.got for r in made.withColumn("got", place_on_curve("latitude", "longitude")).collect())

