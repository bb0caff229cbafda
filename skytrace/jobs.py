"""Catalogue of the batch jobs by name, for the command line."""

from __future__ import annotations

from skytrace.plans import arrivals, live_feed, messages, phase, quality, routes, stored, streams, traffic, windowed

JOBS = {
    "decode_position_log": messages.decode_log,
    "flight_history": messages.flight_history,
    "positions_in_box": messages.positions_in_box,
    "replay_from_offsets": messages.replay_from_offsets,
    "flight_activity_summary": messages.flight_activity_summary,
    "message_quality_counts": messages.message_quality_counts,
    "quarantine_bad_messages": messages.quarantine_bad_messages,
    "repeated_position_reports": messages.repeated_position_reports,
    "aircraft_callsigns": messages.aircraft_callsigns,
    "feed_gaps": messages.feed_gaps,
    "message_schema_drift": messages.message_schema_drift,
    "live_counts": windowed.live_counts_table,
    "airline_perf": windowed.airline_perf_table,
    "airline_perf_hourly": windowed.airline_perf_hourly,
    "airport_traffic": windowed.airport_traffic_table,
    "airport_arrivals": windowed.airport_arrivals_table,
    "distinct_flights_per_window": windowed.distinct_flights_per_window,
    "approx_distinct_flights_per_window": windowed.approx_distinct_flights_per_window,
    "approx_speed_quantiles": windowed.approx_speed_quantiles,
    "busiest_origin_airports": windowed.busiest_origin_airports,
    "window_late_corrections": windowed.window_late_corrections,
    "traffic_rollups": windowed.traffic_rollups,
    "country_traffic": windowed.country_traffic,
    "latest_positions": stored.latest_positions,
    "ordered_latest_positions": stored.ordered_latest_positions,
    "latest_positions_known_time": stored.latest_positions_known_time,
    "latest_positions_in_box": stored.latest_positions_in_box,
    "active_flights": stored.active_flights,
    "deduplicate_stored_history": stored.deduplicate_stored_history,
    "rebuild_live_counts_from_history": stored.rebuild_live_counts_from_history,
    "ingest_lag_per_hour": stored.ingest_lag_per_hour,
    "route_distance": routes.route_distance,
    "route_position": routes.route_position,
    "flight_phase": routes.flight_phase_of_routes,
    "expected_altitude": routes.expected_altitude,
    "route_plan": routes.route_plan,
    "route_endpoints": routes.route_endpoints_of_log,
    "route_volume_with_distance": routes.route_volume_with_distance,
    "route_deviation": routes.route_deviation,
    "position_progress": routes.position_progress,
    "unknown_airport_codes": routes.unknown_airport_codes,
    "latest_reported_positions": routes.latest_reported,
    "nearest_airport_latest": routes.nearest_airport_latest,
    "airport_vicinity_traffic": routes.airport_vicinity_traffic,
    "ingest_state_snapshots": live_feed.ingest_state_snapshots,
    "state_vector_rejects": live_feed.state_vector_rejects,
    "snapshot_fetch_counts": live_feed.snapshot_fetch_counts,
    "publish_live_positions": live_feed.publish_live_positions,
    "merge_feeds": live_feed.merge_feeds,
    "merged_feed_live_counts": live_feed.merged_feed_live_counts,
    "conform_history_rows": quality.conform_history_rows,
    "conform_aggregate_rows": quality.conform_aggregate_rows,
    "aggregate_key_violations": quality.aggregate_key_violations,
    "implausible_jumps": quality.implausible_jumps,
    "flight_path_length": quality.flight_path_length,
    "audit_history_load": quality.audit_history_load,
    "aircraft_tracks": traffic.aircraft_tracks,
    "airspace_load": traffic.airspace_load_of_log,
    "airport_movements": traffic.airport_movements,
    "single_movements": traffic.single_movements,
    "close_encounters": traffic.close_encounters,
    "close_approaches": traffic.close_approaches_of_log,
    "flight_legs": quality.flight_legs,
    "load_history_table": streams.load_history_table,
    "predict_arrivals": arrivals.predict_arrivals,
    "learn_flight_phase": phase.learn_flight_phase,
}
