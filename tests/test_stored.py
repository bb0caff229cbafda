"""Load lags over made-up history rows."""

from __future__ import annotations

from skytrace.plans.stored import ingest_lag_per_hour


def test_lags_of_very_old_event_times_do_not_overflow(spark, scratch_dir):
    rows = spark.range(6000).selectExpr(
        "id", "timestamp'1970-01-01 00:00:00' AS event_time", "timestamp'2026-11-02 00:00:00' AS ingested_at"
    )
    rows.write.parquet(f"{scratch_dir}/stored_positions.parquet")
    (row,) = ingest_lag_per_hour(spark, scratch_dir).collect()
    assert (row.stored_rows, row.late_rows) == (6000, 6000)
    assert row.mean_lag_s == row.max_lag_s == 1793577600.0
