"""Encoding and decoding of OTLP JSON values and attribute lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, null_if_empty, empty_if_null
from signalyard.functions.labels import resolve_key_conflicts, sorted_entries

_SCALAR_FIELDS = ("stringValue", "intValue", "doubleValue", "boolValue", "bytesValue")
_NESTED_FIELDS = ("arrayValue", "kvlistValue")

ANY_VALUE_TYPE = "struct<{}>".format(
    ", ".join(f"{name}: string" for name in _SCALAR_FIELDS + _NESTED_FIELDS)
)
ATTRIBUTES_TYPE = f"array<struct<key: string, value: {ANY_VALUE_TYPE}>>"

_JSON_WHITESPACE = r"[ \t\r\n]*"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_PLAIN_INTEGER = r"(?:0|-?[1-9][0-9]{0,17})(?![0-9.eE])"
_SCALAR_KEY = '"({})"'.format("|".join(_SCALAR_FIELDS))


def preserve_number_literals(message: ColumnOrName) -> Column:
    """Quote numeric values that parsing would otherwise normalize, such as 1.0 to 1.

    The original key is kept, so the last duplicate key still takes precedence. A marker key with a `#`
    suffix records that the value was a number.
    """
    pattern = f"{_SCALAR_KEY}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}(?!{_PLAIN_INTEGER})({_JSON_NUMBER})"
    return F.regexp_replace(message, pattern, '"$1":"$2","$1#":"$2"')


def any_value_to_string(value: Column) -> Column:
    """Convert an `ANY_VALUE_TYPE` to a string: scalars verbatim, lists and maps as compact JSON, `{}` as empty."""
    nested_json = F.coalesce(*(value[name] for name in _NESTED_FIELDS))
    unquoted_json = F.regexp_replace(
        nested_json, rf'{_SCALAR_KEY}:"([^"]*)"(?=,"\1#":"\2")', '"$1":$2'
    )
    restored_json = F.regexp_replace(unquoted_json, r',"[a-z]+Value#":"[^"]*"', "")
    return F.coalesce(
        *(value[name] for name in _SCALAR_FIELDS),
        restored_json,
        F.when(value.isNotNull(), ""),
    )


def attributes_to_map(attributes: Column) -> Column:
    """Convert an `ATTRIBUTES_TYPE` list to a string map sorted by key, keeping the last value for duplicate keys."""

    def to_indexed_entry(attr: Column, i: Column) -> Column:
        return F.struct(
            attr["key"].alias("key"),
            i,
            empty_if_null(any_value_to_string(attr["value"])).alias("value"),
        )

    valid_attributes = F.filter(
        F.coalesce(attributes, F.array()), lambda attr: attr["key"].isNotNull()
    )
    return resolve_key_conflicts(F.transform(valid_attributes, to_indexed_entry))


def parse_int64(text: Column) -> Column:
    """Parse a 64-bit integer, which may be quoted or unquoted in OTLP. Return null if it is invalid."""
    return text.try_cast("bigint")


def normalize_hex_id(hex_id: Column) -> Column:
    """Lowercase a trace or span id, returning null if it is empty."""
    return F.lower(null_if_empty(hex_id))


def is_valid_id(hex_id: Column, num_digits: int) -> Column:
    """Check that the id has exactly `num_digits` hex digits and is not all zeros."""
    return empty_if_null(hex_id).rlike(rf"\A(?!0+\z)[0-9a-fA-F]{{{num_digits}}}\z")


def to_string_value(text: Column) -> Column:
    return F.struct(text.alias("stringValue"))


def map_to_attributes(labels: ColumnOrName) -> Column:
    """Convert a string map to an OTLP attribute list sorted by key."""
    return F.transform(
        sorted_entries(labels),
        lambda entry: F.struct(
            entry["key"].alias("key"), to_string_value(entry["value"]).alias("value")
        ),
    )
