"""Which keys and value types messages really hold, next to the fields that are read.

The decoder ignores keys it doesn't know and reads a value of the wrong type as
NULL. Both lose data without a trace; here they are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.operators.decode import decode_messages, is_json_object
from skytrace.schemas import HISTORY_COLUMNS, LOG_KEY, MESSAGE_FIELDS


def _typed_keys(text: Column) -> Column:
    """(key, json_type) of each top-level entry of a JSON object, in order; repeated keys included.

    Spark reads the values of a map of texts whatever their type, but then 1 and
    "1" look alike. So each text token first gets a letter in front. Escapes
    could hide the end of a token and are blanked out for this; the keys
    themselves come from the text as it was.
    """
    marked = F.regexp_replace(F.regexp_replace(text, r"\\.", "_"), '"([^"]*+)"', '"s$1"')
    values = F.map_values(F.from_json(marked, "map<string,string>"))
    kind = F.transform(values, lambda v: (
        F.when(v.isNull(), "null").when(v.startswith("s"), "string").when(v.startswith("{"), "object")
        .when(v.startswith("["), "array").when(v.isin("true", "false"), "boolean").when(v.rlike("^-?[0-9]+$"), "integer")
        .otherwise("number")
    ))
    return F.arrays_zip(F.json_object_keys(text).alias("key"), kind.alias("json_type"))


def _last_of_each_key(entries: Column) -> Column:
    """Of a key that occurs more than once, the last entry, which is also the one that the decoder reads."""
    keys = F.transform(entries, lambda e: e["key"])
    later = F.filter(entries, lambda e, k: ~F.array_contains(F.slice(keys, k + 2, F.size(keys)), e["key"]))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(later)


def schema_drift(log: DataFrame) -> DataFrame:
    """One row per top-level key and JSON type of its values, over all distinct records that are JSON objects.

    json_type is string, integer (a number without fraction or exponent), number
    (any other), boolean, null, object or array. `messages` counts records,
    `declared` tells the fields that are decoded, and `lost` counts the records
    whose value is not null but reaches no decoded column.
    """
    records = log.select(*LOG_KEY, "value").distinct().where(is_json_object(F.col("value")))
    decoded = decode_messages(records, "value", keep=["value"])
    missing = [F.when(F.col(c).isNull(), F.lit(field)) for field, c in zip(MESSAGE_FIELDS, HISTORY_COLUMNS)]
    entries = decoded.select(
        _typed_keys(F.col("value").cast("string")).alias("entries"), F.array_compact(F.array(*missing)).alias("missing")
    )
    each = entries.select("missing", F.inline(_last_of_each_key(F.col("entries"))))
    declared = F.col("key").isin(MESSAGE_FIELDS)
    lost = (F.col("json_type") != "null") & (~declared | F.array_contains("missing", F.col("key")))
    return each.groupBy("key", "json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.first(declared).alias("declared"), F.count_if(lost).alias("lost")
    )
