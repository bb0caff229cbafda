"""Jobs that no single SQL statement covers, on the tables of sf0.01."""

from __future__ import annotations

from compare import diff
from skytrace.plans import messages, stored


def test_ordered_positions_are_delivered_in_order(spark, sf01):
    ids = [r.flight_id for r in stored.ordered_latest_positions(spark, sf01).collect()]
    known = [i for i in ids if i is not None]
    assert known == sorted(known, key=str.encode) and ids == known + [None] * (len(ids) - len(known))
