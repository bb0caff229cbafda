"""Pairs of aircraft that came too close at any instant, from what they flew between their reports."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions.geo import POINT_EPSILON, central_angle
from skytrace.operators.encounters import MINUTE_US, TRACK_COLUMNS, report_pairs
from skytrace.schemas import EARTH_RADIUS_KM

#: Flown pieces are at most this long, about a minute of an airliner, so that a straight line can stand for each.
PIECE_KM = 16.0
AXES = ("x", "y", "z")
PIECE_COLUMNS = ["begin", "end", *[f"{a}{n}" for n in "12" for a in AXES], "ft1", "ft2"]


def _computed(df: DataFrame, columns: list[str]) -> DataFrame:
    """Only `columns`, as values: filters that follow read them and do not compute them again.

    The optimizer moves no filter below a generator whose output it reads.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def flown_pieces(records: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """What each aircraft flew between its reports, in pieces within one minute and `PIECE_KM`.

    A piece has its begin and end in microseconds of the minute, and there the
    unit vectors (x1, y1, z1) and (x2, y2, z2) and the altitudes ft1 and ft2.
    Aircraft fly on the great circle between reports at an even speed. A report
    more than `max_gap_minutes` after the one before is a piece by itself.
    Altitudes of 0 or less mean unknown: the other end's altitude holds for the
    stretch, and stretches without any are left out.
    """
    pairs = report_pairs(records)
    follows = F.coalesce(F.col("t2") - F.col("t1") <= max_gap_minutes * MINUTE_US, F.lit(False))
    spans = pairs.withColumn("follows", follows).select(
        "icao24", "t2", F.when(F.col("follows"), F.col("t1")).otherwise(F.col("t2")).alias("t1"),
        *[F.when(F.col("follows"), F.col(f"prev_{c}")).otherwise(F.col(c)).alias(f"prev_{c}") for c in TRACK_COLUMNS],
        *TRACK_COLUMNS,
    )
    before, after = (F.when(F.col(c) > 0, F.col(c).cast("double")) for c in ("prev_altitude_ft", "altitude_ft"))
    spans = spans.withColumn("ft_from", F.coalesce(before, after)).withColumn("ft_to", F.coalesce(after, before))
    spans = spans.filter(F.col("ft_from").isNotNull()).withColumn(
        "angle", central_angle("prev_latitude", "prev_longitude", "latitude", "longitude")
    ).filter(math.pi - F.col("angle") >= POINT_EPSILON)
    for prefix, end in (("prev_", "from"), ("", "to")):
        phi, lam = F.radians(f"{prefix}latitude"), F.radians(f"{prefix}longitude")
        for axis, value in zip(AXES, (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))):
            spans = spans.withColumn(f"{axis}_{end}", value)

    # A report on the minute also belongs to the minute that it begins.
    minutes = spans.withColumn(
        "m", F.explode(F.sequence(F.col("t1") - F.pmod("t1", F.lit(MINUTE_US)), F.col("t2"), F.lit(MINUTE_US)))
    )
    begin, end = F.greatest(F.col("t1") - F.col("m"), F.lit(0)), F.least(F.col("t2") - F.col("m"), F.lit(MINUTE_US))
    minutes = minutes.withColumn("first", begin).withColumn("long", end - begin).withColumn("flight_us", F.greatest(F.col("t2") - F.col("t1"), F.lit(1)))
    parts = F.greatest(F.ceil(F.col("angle") * EARTH_RADIUS_KM * F.col("long") / F.col("flight_us") / PIECE_KM), F.lit(1))
    pieces = minutes.withColumn("parts", parts).withColumn("part", F.explode(F.sequence(F.lit(1), F.col("parts"))))
    pieces = pieces.withColumn("begin", F.col("first") + F.col("long") * (F.col("part") - 1) / F.col("parts")).withColumn(
        "end", F.col("first") + F.col("long") * F.col("part") / F.col("parts")
    )
    for n, at in (("1", "begin"), ("2", "end")):
        f, angle = F.col(f"f{n}"), F.col("angle")
        point = angle < POINT_EPSILON
        pieces = pieces.withColumn(f"f{n}", (F.col(at) + F.col("m") - F.col("t1")) / F.col("flight_us"))
        pieces = pieces.withColumn("a", F.when(point, 1 - f).otherwise(F.sin((1 - f) * angle) / F.sin(angle)))
        pieces = pieces.withColumn("b", F.when(point, f).otherwise(F.sin(f * angle) / F.sin(angle)))
        for axis in AXES:
            pieces = pieces.withColumn(f"{axis}{n}", F.col("a") * F.col(f"{axis}_from") + F.col("b") * F.col(f"{axis}_to"))
        pieces = pieces.withColumn(f"ft{n}", F.col("ft_from") + f * (F.col("ft_to") - F.col("ft_from")))
    return _computed(pieces.withColumn("minute", F.timestamp_micros("m")), ["icao24", "minute", *PIECE_COLUMNS])


def close_approaches(pieces: DataFrame, max_km: float = 9.26, max_ft: float = 1000.0) -> DataFrame:
    """Pairs of aircraft that at some instant were within `max_km` and less than `max_ft` of height.

    Takes the pieces of `flown_pieces`. Two pieces are compared over the time
    that they share, by the closest approach of their relative motion while the
    heights are close, so encounters between reports are found as well.

    Space is cut into cubes four times as wide as the middles of two such pieces
    can be apart. One aircraft of a pair stays in its own cube, the other is sent
    to every cube within reach, so two pieces meet exactly once and no task
    holds all the traffic of a minute. Cubes have no seams at the poles or at
    180 degrees.
    """
    reach = 1.001 * (max_km + PIECE_KM)

    def cube(offset: float, axis: str) -> Column:
        return F.floor(((F.col(f"{axis}1") + F.col(f"{axis}2")) / 2 * EARTH_RADIUS_KM + offset) / (4 * reach))

    cubes = [f"cube_{a}" for a in AXES]

    def named(placed: DataFrame, which: str) -> DataFrame:
        return placed.select("minute", *cubes, F.col("icao24").alias(f"aircraft_{which}"), *[F.col(c).alias(f"{c}_{which}") for c in PIECE_COLUMNS])

    own, reached = pieces, pieces
    for a, name in zip(AXES, cubes):
        own = own.withColumn(name, cube(0, a))
        reached = reached.withColumn(name, F.explode(F.sequence(cube(-reach, a), cube(reach, a))))
    met = named(own, "a").join(named(reached, "b"), ["minute", *cubes]).filter(
        (F.col("aircraft_a") < F.col("aircraft_b")) & (F.col("begin_a") <= F.col("end_b")) & (F.col("begin_b") <= F.col("end_a"))
    )

    # Where both are when the shared time begins (1) and ends (2), and how far apart in height.
    for n, at in (("1", F.greatest("begin_a", "begin_b")), ("2", F.least("end_a", "end_b"))):
        for w in ("a", "b"):
            long = F.col(f"end_{w}") - F.col(f"begin_{w}")
            met = met.withColumn(f"f{n}_{w}", F.when(long > 0, (at - F.col(f"begin_{w}")) / long).otherwise(0.0))

    def inside(c: str, n: str, w: str) -> Column:
        return F.col(f"{c}1_{w}") + F.col(f"f{n}_{w}") * (F.col(f"{c}2_{w}") - F.col(f"{c}1_{w}"))

    up1, up2 = F.col("up1"), F.col("up2")
    met = met.withColumn("up1", inside("ft", "1", "a") - inside("ft", "1", "b")).withColumn("up2", inside("ft", "2", "a") - inside("ft", "2", "b"))
    met = _computed(met, met.columns).filter((F.least(up1, up2) < max_ft) & (F.greatest(up1, up2) > -max_ft))
    over, under = ((limit - up1) / F.when(up1 != up2, up2 - up1) for limit in (max_ft, -max_ft))
    # greatest() and least() skip the NULLs of an even height.
    met = met.withColumn("from", F.greatest(F.lit(0.0), F.least(over, under))).withColumn("to", F.least(F.lit(1.0), F.greatest(over, under)))
    for a in AXES:
        for n in ("1", "2"):
            for w in ("a", "b"):
                met = met.withColumn(f"{a}{n}{w}", inside(a, n, w))
        met = met.withColumn(f"d{a}", F.col(f"{a}1a") - F.col(f"{a}1b")).withColumn(f"v{a}", F.col(f"{a}2a") - F.col(f"{a}2b") - F.col(f"d{a}"))

    def dot(left: str, right: str) -> Column:
        x, y, z = (F.col(left.format(a)) * F.col(right.format(a)) for a in AXES)
        return x + y + z

    speed = dot("v{}", "v{}")
    nearest = F.when(speed > 0, -dot("d{}", "v{}") / speed).otherwise(0.0)
    met = met.withColumn("u", F.least(F.greatest(nearest, F.col("from")), F.col("to")))
    for w in ("a", "b"):
        for a in AXES:
            met = met.withColumn(f"p{a}{w}", F.col(f"{a}1{w}") + F.col("u") * (F.col(f"{a}2{w}") - F.col(f"{a}1{w}")))
        met = met.withColumn(f"r{w}", F.sqrt(dot("p{}" + w, "p{}" + w)))
    for a in AXES:
        met = met.withColumn(f"g{a}", F.col(f"p{a}a") / F.col("ra") - F.col(f"p{a}b") / F.col("rb"))
    met = met.withColumn("km", 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(dot("g{}", "g{}")) / 2))
    near = _computed(met, ["aircraft_a", "aircraft_b", "minute", "km"]).filter(F.col("km") <= max_km)
    minutes = near.groupBy("aircraft_a", "aircraft_b", "minute").agg(F.min("km").alias("km"))
    return minutes.groupBy("aircraft_a", "aircraft_b").agg(
        F.count(F.lit(1)).alias("close_minutes"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.min("km").alias("min_km"),
    )
