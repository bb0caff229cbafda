"""Physical plans: no Python in the hot path, pushed-down scans, broadcast dimensions."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from skytrace.plans import messages, stored


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_offset_filter_and_column_pruning_reach_the_scan(spark, sf01):
    text = _plan(messages.replay_from_offsets(spark, sf01, starts={0: 5000100}))
    assert "PushedFilters" in text and "log_offset" in text.split("PushedFilters")[1].split("\n")[0]
    box = _plan(stored.latest_positions_in_box(spark, sf01))
    read_schema = box.split("ReadSchema:")[1].split("\n")[0]
    assert "icao24" not in read_schema and "heading_deg" not in read_schema
