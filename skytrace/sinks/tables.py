"""Definitions of the database tables and the view that the jobs write and serve.

The statements run on PostgreSQL and on other databases with standard SQL.
Column names are quoted, as Spark writes them.
"""

from __future__ import annotations

from skytrace.schemas import (
    AGGREGATE_KEY_LIMITS, COORDINATE_PRECISION, COORDINATE_SCALE, HISTORY_COLUMNS, HISTORY_TEXT_LIMITS, LATEST_COLUMNS,
)

_COORDINATE = f"DECIMAL({COORDINATE_PRECISION},{COORDINATE_SCALE})"
_MEASURES = {
    "live_counts": ['"flight_count" INTEGER'],
    "airline_perf": ['"updates" INTEGER', '"avg_speed_kmh" DECIMAL(6,1)', '"max_altitude_ft" INTEGER'],
    "airport_traffic": ['"departures" INTEGER'],
}


def _create(table: str, columns: list[str]) -> str:
    return f"CREATE TABLE {table} ({', '.join(columns)})"


def table_definitions(timestamp: str = "TIMESTAMP WITH TIME ZONE", long_text: str = "TEXT") -> list[str]:
    """CREATE statements: the flight history, the three aggregates, rejected_rows
    (what the tables refused, as JSON), loaded_batches (which micro-batches are in)
    and the view latest_positions, each flight's newest stored row.

    `long_text` is the database's type for texts of any length, CLOB in standard SQL.
    """
    types = {name: f"VARCHAR({limit})" for name, limit in [("source", 20), *HISTORY_TEXT_LIMITS]}
    types |= {"event_time": timestamp, "latitude": _COORDINATE, "longitude": _COORDINATE}
    history = [f'"{c}" {types.get(c, "INTEGER")}' for c in HISTORY_COLUMNS]
    out = [_create("flight_events", [
        '"id" BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY', *history,
        f'"ingested_at" {timestamp} DEFAULT CURRENT_TIMESTAMP',
    ])]
    for table, (key, limit) in AGGREGATE_KEY_LIMITS.items():
        out.append(_create(table, [
            f'"window_start" {timestamp} NOT NULL', f'"window_end" {timestamp}', f'"{key}" VARCHAR({limit}) NOT NULL',
            *_MEASURES[table], f'PRIMARY KEY ("window_start", "{key}")',
        ]))
    out.append(_create("rejected_rows", ['"table_name" VARCHAR(100)', '"reject_reason" VARCHAR(100)', f'"row_json" {long_text}']))
    out.append(_create("loaded_batches", ["query_id VARCHAR(200) NOT NULL", "batch_id BIGINT NOT NULL", "PRIMARY KEY (query_id, batch_id)"]))
    out.append('CREATE INDEX flight_events_latest ON flight_events ("flight_id", "event_time")')
    # A row is the newest if no other of its flight is later; a missing time counts as the latest, ties go to the last id.
    same = '(n."flight_id" = e."flight_id" OR (n."flight_id" IS NULL AND e."flight_id" IS NULL))'
    tie = '(n."event_time" = e."event_time" OR (n."event_time" IS NULL AND e."event_time" IS NULL)) AND n."id" > e."id"'
    later = f'n."event_time" > e."event_time" OR (n."event_time" IS NULL AND e."event_time" IS NOT NULL) OR ({tie})'
    columns = ", ".join(f'e."{c}"' for c in LATEST_COLUMNS)
    out.append(f"CREATE VIEW latest_positions AS SELECT {columns} FROM flight_events e "
               f"WHERE NOT EXISTS (SELECT 1 FROM flight_events n WHERE {same} AND ({later}))")
    return out
