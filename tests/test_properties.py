"""Properties over generated records: decoding undoes encoding, counts add up."""

from __future__ import annotations

import datetime as dt

from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytrace.operators.decode import decode_messages
from skytrace.operators.encode import encode_messages
from skytrace.operators.windows import airline_perf, live_counts
from skytrace.schemas import HISTORY_COLUMNS, history_schema

UTC = dt.timezone.utc
text = st.one_of(st.none(), st.text(max_size=12))
ints = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
coords = st.one_of(st.none(), st.floats(min_value=-180, max_value=180, allow_nan=False))
times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2100, 1, 1), timezones=st.just(UTC)),
)
records = st.lists(
    st.tuples(text, text, text, text, times, coords, coords, ints, ints, ints, text, text, text), max_size=30
)
SETTINGS = settings(
    max_examples=10,
    deadline=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


def _naive(v):
    return v.astimezone(UTC).replace(tzinfo=None, fold=0) if isinstance(v, dt.datetime) else v


@SETTINGS
@given(rows=records)
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, history_schema())
    back = decode_messages(encode_messages(df, keys=[("timestamp" if c == "event_time" else c) for c in HISTORY_COLUMNS]))
    got = Counter(repr(tuple(r)) for r in back.select(*HISTORY_COLUMNS).collect())
    want = Counter(repr(tuple(_naive(v) for v in r)) for r in rows)
    assert got == want, (got - want, want - got)


@SETTINGS
@given(rows=records)
def test_window_counts_add_up(spark, rows):
    df = spark.createDataFrame(rows, history_schema())
    timed = sum(1 for r in rows if r[4] is not None)
    assert (live_counts(df).agg(F.sum("flight_count")).first()[0] or 0) == timed
    assert (airline_perf(df).agg(F.sum("updates")).first()[0] or 0) == timed
