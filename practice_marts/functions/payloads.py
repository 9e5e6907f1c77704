"""Strict JSON object parsing that preserves each value's original JSON type.

Spark parses ``7`` and ``"7"`` to the same string. To distinguish them, string values are prefixed
with a one-character tag before parsing. The functions here accept and return these tagged values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from practice_marts.functions.casts import read_integer, parse_iso_timestamp
from practice_marts.schemas import INT, TEXT, TIME, layout

_SENTINEL_FIELD = "_edge_of_payload"
# On some errors Spark returns a partial result, but also sets the corrupt record column.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Match a complete JSON string. For field values, the preceding colon is copied in as the tag.
_STRING_TAG = ":"
_JSON_STRING_PATTERN = r'(?:(:)[ \t\r\n]*+)?"((?:[^"\\]++|\\.)*+"?)'
_TAGGED_STRING_REPLACEMENT = '$1"$1$2'


def parse_json_struct(payload: Column, schema: StructType) -> Column:
    """Parse the ``schema`` fields into a struct; null unless ``payload`` is exactly one object."""
    return _parse_object(
        payload, layout(**dict.fromkeys([*schema.names, _SENTINEL_FIELD], TEXT))
    )


def parse_json_map(payload: Column) -> Column:
    """Parse all top-level fields into a map; null unless ``payload`` is exactly one object."""
    return _parse_object(payload, MapType(TEXT, TEXT))


def json_type(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a tagged value to an integer, timestamp or string.

    Integer and timestamp casts return null on a type mismatch. Any value can be cast to a string.
    """
    if data_type == INT:
        return read_integer(value)
    text = F.when(value.startswith(_STRING_TAG), F.substr(value, F.lit(2))).otherwise(
        value
    )
    return parse_iso_timestamp(text) if data_type == TIME else text


def _parse_object(payload: Column, data_type: DataType) -> Column:
    # Spark stops parsing after the first value, so it would accept trailing text. To detect this,
    # wrap the payload in a three-element array between two sentinels. Each sentinel holds the
    # payload's hash, which the payload can't contain, so a payload that closes the array and opens
    # another leaves neither array with both sentinels.
    payload_hash = F.xxhash64(payload).cast(TEXT)
    sentinel = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":'), payload_hash, F.lit("}"))
    tagged = F.regexp_replace(payload, _JSON_STRING_PATTERN, _TAGGED_STRING_REPLACEMENT)
    wrapped = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        tagged,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    parsed = F.from_json(
        wrapped,
        layout(values=ArrayType(data_type), unreadable=TEXT),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_object(wrapper: Column) -> Column:
        values = wrapper["values"]
        before, value, after = (F.get(values, index) for index in range(3))
        has_sentinels = (
            (F.size(values) == 3)
            & (before[_SENTINEL_FIELD] == payload_hash)
            & (after[_SENTINEL_FIELD] == payload_hash)
        )
        return F.when(wrapper["unreadable"].isNull() & has_sentinels, value)

    # Bind the result to a lambda variable so the JSON is parsed once, not once per reference.
    return F.transform(F.array(parsed), unwrap_object)[0]
