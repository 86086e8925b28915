"""Decoding of the JSON text carried in feed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Text fields take any value, so every object can be read with this schema.
_ANY_OBJECT = T.StructType([T.StructField("type", T.StringType())])


def decode_json(value: Column | str, schema: T.StructType) -> Column:
    """Parse UTF-8 JSON bytes or text against a fixed schema, permissively.

    Input that is not one complete object (see :func:`is_json_object`) gives NULL, also
    where a parser could read its beginning; a field whose JSON type does not fit is
    NULL while its siblings survive; a JSON number in a string field keeps its text;
    undeclared fields are ignored.

    The text is parsed once, as the first of two elements of an array: only a complete
    value can be followed by the second.
    """
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("string")
    closed = F.rtrim(text, F.lit(" \t\r\n")).endswith("}")
    pair = F.from_json(F.when(closed, F.concat(F.lit("["), text, F.lit(",{}]"))), T.ArrayType(schema))
    # Bound to a lambda variable, the parsed pair is computed once for its two uses.
    return F.get(F.transform(F.array(pair), lambda p: F.when(F.size(p) == 2, F.get(p, 0))), 0)


def is_json_object(value: Column | str) -> Column:
    """True when the bytes or text hold one well-formed JSON object and nothing else.

    NULL, empty text, cut-off text, JSON that is not an object (an array, a number,
    ``null``) and an object followed by other text give False. Field types are not
    checked here.
    """
    return decode_json(value, _ANY_OBJECT).isNotNull()
