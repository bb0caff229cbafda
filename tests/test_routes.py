"""Great-circle route maths on the airports of the live map area."""

from __future__ import annotations

import math

import pytest

# Two airport positions of the map area (degrees): a northern and a western one.
AIRPORTS = [("DEL", 28.5561, 77.1000), ("BOM", 19.0896, 72.8656), ("ANT", -28.5561, -102.9)]


def _haversine_km(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 6371.0088 * 2 * math.asin(math.sqrt(min(1.0, h)))


def test_cross_track_distance(spark):
    from pyspark.sql import functions as F

    from skytrace.functions.geo import cross_track_km, route_point

    rows = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 10.0, 1.0, 5.0), (28.5561, 77.1, 19.0896, 72.8656, None, None), (5.0, 5.0, 5.0, 5.0, 6.0, 6.0)],
        "la1 double, lo1 double, la2 double, lo2 double, la3 double, lo3 double",
    )
    mid = route_point("la1", "lo1", "la2", "lo2", F.lit(0.37))
    rows = rows.withColumn("la3", F.coalesce("la3", mid["latitude"])).withColumn("lo3", F.coalesce("lo3", mid["longitude"]))
    got = [r.x for r in rows.select(cross_track_km("la1", "lo1", "la2", "lo2", "la3", "lo3").alias("x")).collect()]
    assert got[0] == pytest.approx(6371.0088 * math.radians(1.0), rel=1e-9)
    assert got[1] == pytest.approx(0.0, abs=1e-6)
    assert got[2] is None
