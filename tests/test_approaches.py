"""Close approaches are found at any instant, not only when aircraft report.

All positions here are made up for the test.
"""

from __future__ import annotations

import math
import random

from cases import at

from skytrace.operators.approaches import close_approaches, flown_pieces


def approaches(spark, rows):
    """Close pairs of reports (icao24, event_time, latitude, longitude, altitude_ft)."""
    schema = "icao24 string, event_time timestamp, latitude double, longitude double, altitude_ft double, log_partition int, log_offset long"
    reports = spark.createDataFrame([(*row, 0, n) for n, row in enumerate(rows)], schema)
    return {(r.aircraft_a, r.aircraft_b): r for r in close_approaches(flown_pieces(reports)).collect()}


def test_aircraft_that_pass_between_two_minutes(spark):
    # Head-on at 900 km/h each along the equator, 0.02 degrees apart; they pass at half past minute 1.
    rows = []
    for minute in range(4):
        east = 15 * (minute - 1.5) / 111.195
        rows += [("a", at(0, minute), 0.0, east, 30000.0), ("b", at(0, minute), 0.02, -east, 30500.0), ("c", at(0, minute), 0.02, -east, 31000.0)]
    got = approaches(spark, rows)
    assert got.keys() == {("a", "b"), ("b", "c")}
    assert math.isclose(got["a", "b"].min_km, 0.02 * 111.195, abs_tol=1e-3)
    assert (got["a", "b"].close_minutes, got["a", "b"].first_minute) == (1, at(0, 1))


def test_moving_aircraft_equal_a_dense_sampling(spark):
    rng, rows, tracks = random.Random(5), [], {}
    for n in range(40):
        ends = [(rng.uniform(59.5, 60.5), rng.uniform(-1, 1), rng.uniform(30000, 33000)) for _ in range(2)]
        tracks[f"a{n}"] = ends
        rows += [(f"a{n}", at(0, 4 * i), *end) for i, end in enumerate(ends)]
    found, steps = {}, 2400

    def path(ends):
        (p1, l1, h1), (p2, l2, h2) = ends
        v1, v2 = ([math.cos(math.radians(p)) * math.cos(math.radians(l)), math.cos(math.radians(p)) * math.sin(math.radians(l)), math.sin(math.radians(p))] for p, l in ((p1, l1), (p2, l2)))
        d = math.acos(sum(x * y for x, y in zip(v1, v2)))
        for i in range(steps + 1):
            f = i / steps
            yield [6371.0088 * (math.sin((1 - f) * d) * x + math.sin(f * d) * y) / math.sin(d) for x, y in zip(v1, v2)], h1 + f * (h2 - h1)

    paths = {name: list(path(ends)) for name, ends in tracks.items()}
    for a in paths:
        for b in paths:
            if a < b:
                near = [math.dist(p, q) for (p, h), (q, g) in zip(paths[a], paths[b]) if abs(h - g) < 1000]
                if near:
                    found[a, b] = min(near)
    got = approaches(spark, rows)
    assert sum(d < 9.2 for d in found.values()) > 50
    assert {pair for pair, d in found.items() if d < 9.2} <= got.keys() <= {pair for pair, d in found.items() if d < 9.32}
    assert all(abs(r.min_km - found[pair]) < 0.06 for pair, r in got.items())
