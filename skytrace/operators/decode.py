"""Decode landed log records into position messages.

Each record's value is UTF-8 JSON matched against the 13 message fields with
Spark's JSON reader (JVM side, no Python): a missing, null or wrongly typed
field is NULL, integers must be JSON integers within 32 bits, numbers given as
text are NULL in numeric fields, and a value that is not a UTF-8 JSON object
gives all fields NULL. The timestamp text becomes event_time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.strict_json import json_object
from skytrace.functions.time import parse_event_time
from skytrace.schemas import HISTORY_COLUMNS, MESSAGE_SCHEMA


def _text(value: Column) -> Column:
    s = value.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def is_json_object(value: Column) -> Column:
    """True when the bytes are valid UTF-8 holding a JSON object."""
    return json_object(_text(value), T.StructType()).isNotNull()


def message_struct(value: Column, fields: list[str] | None = None) -> Column:
    """Message fields parsed from a binary or string JSON value.

    With `fields` (history column names), only those message keys are
    converted, which saves a good part of the parsing work.
    """
    wanted = {"timestamp" if f == "event_time" else f for f in (fields or HISTORY_COLUMNS)}
    schema = T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name in wanted])
    return json_object(_text(value), schema)


def _number(c: Column) -> Column:
    # "NaN" and "Infinity" given as text are not numbers in a message.
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def decoded_columns(msg: Column, fields: list[str] | None = None) -> list[Column]:
    """History columns from a parsed message struct, in history order."""
    special = {
        "event_time": lambda: parse_event_time(msg["timestamp"]),
        "latitude": lambda: _number(msg["latitude"]),
        "longitude": lambda: _number(msg["longitude"]),
    }
    names = [c for c in HISTORY_COLUMNS if fields is None or c in fields]
    return [(special[n]() if n in special else msg[n]).alias(n) for n in names]


def decode_messages(
    df: DataFrame, value_col: str = "value", keep: list[str] | None = None, fields: list[str] | None = None
) -> DataFrame:
    """Add decoded history columns (all 13, or `fields`) from `value_col`.

    `keep` lists the input columns to carry along (default: every column but
    the value). Rows are never dropped; undecodable values give NULL fields.
    """
    if keep is None:
        keep = [c for c in df.columns if c != value_col]
    # Parse once into a struct column, then release the decoded fields through
    # a one-element inline(). The generator is a barrier for predicate
    # pushdown: without it a later filter such as `event_time IS NOT NULL`
    # would be rewritten in terms of from_json and parse every message again
    # for each reference.
    parsed = df.select(*keep, message_struct(F.col(value_col), fields).alias("_msg"))
    decoded = F.struct(*decoded_columns(F.col("_msg"), fields))
    return parsed.select(*keep, F.inline(F.array(decoded)))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per log record identity: rows landed twice are the same record.

    Copies of a record are identical rows, so a plain distinct over the
    record's identity and the columns in use is the same as keeping one row
    per (log_partition, log_offset). It runs as a hash aggregate; streams
    remember the offsets they have seen instead.
    """
    return df.distinct()


def decode_position_log(log: DataFrame, keep_value: bool = False, fields: list[str] | None = None) -> DataFrame:
    """Every distinct landed record decoded, with its log identity and log_time.

    Only `fields` (default: all history columns and log_time) are parsed and
    carried, and decoding runs before the de-duplication, so only the columns
    a job uses travel through the de-duplication shuffle. Name "log_time" in
    `fields` to keep the record's arrival time.
    """
    with_time = fields is None or "log_time" in fields
    keep = ["log_partition", "log_offset"] + (["log_time"] if with_time else []) + (["value"] if keep_value else [])
    return distinct_records(decode_messages(log, "value", keep=keep, fields=fields))


def history_records(log: DataFrame) -> DataFrame:
    """The flight history: the 13 decoded columns of every distinct record."""
    return decode_position_log(log).select(*HISTORY_COLUMNS)
