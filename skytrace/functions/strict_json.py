"""Read text that must be exactly one JSON value.

Spark's JSON functions stop after the first value and ignore what follows, so
`{"a": 1} trailing` would pass. Here the text becomes the first element of an
array that ends in a marker: the marker is the second element only if the text
holds one whole value and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER = "_end_of_text"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _marked(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_MARKER}":1}}]'))


def json_object(text: Column, fields: T.StructType) -> Column:
    """struct of `fields` read from the text; NULL unless it is one JSON object.

    A missing, null or wrongly typed field is NULL.
    """
    element = T.StructType([*fields.fields, T.StructField(_MARKER, T.IntegerType())])
    both = F.from_json(_marked(text), T.ArrayType(element), _STRICT)
    # transform() names the parsed array, so that the text is parsed once.
    return F.transform(F.array(both), lambda b: F.when(F.get(b, 1)[_MARKER] == 1, F.get(b, 0)))[0]


def is_json(text: Column) -> Column:
    """Whether the text is one JSON value of any kind; NULL text is not."""
    return F.coalesce(F.try_variant_get(F.try_parse_json(_marked(text)), f"$[1].{_MARKER}", "int") == 1, F.lit(False))
