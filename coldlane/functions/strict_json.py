"""Strict JSON parsing on top of `from_json`.

`from_json` ignores content after the first value and continues past some errors. To detect this,
the input is wrapped in two sentinels, as `{"values": [sentinel, text, sentinel]}`. It is exactly
one well-formed value if parsing succeeds and both sentinels are in their expected positions. The
sentinel is a hash of the input, so the input cannot spoof it.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from coldlane.functions.numeric import or_false
from coldlane.schemas import TEXT, schema

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"


def _sentinel(text: Column) -> Column:
    return F.xxhash64(text).cast(TEXT)


def _parse_with_sentinels(
    text: Column, dtype: DataType, prefix: str = "", suffix: str = ""
) -> Column:
    """Parse `text` as `dtype`. `prefix` and `suffix` wrap the sentinels to match that type."""
    sentinel = F.concat(F.lit(f'{prefix}"'), _sentinel(text), F.lit(f'"{suffix}'))
    wrapped = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return F.from_json(
        wrapped, schema(values=ArrayType(dtype), error=TEXT), _STRICT_OPTIONS
    )


def _is_valid_parse(
    text: Column, parsed: Column, unwrap: Callable[[Column], Column]
) -> Column:
    values = parsed["values"]
    first = unwrap(F.get(values, 0))
    last = unwrap(F.get(values, 2))
    sentinels_match = (
        (F.size(values) == 3) & (first == last) & (first == _sentinel(text))
    )
    return or_false(parsed["error"].isNull() & sentinels_match)


def try_parse_object(text: Column, fields: StructType) -> Column:
    """Parse string fields from a JSON object. Pass the result to `object_fields` to validate it."""
    return _parse_with_sentinels(text, fields, f'{{"{fields.names[0]}":', "}")


def object_fields(text: Column, parsed: Column, fields: StructType) -> Column:
    """Return the fields from `try_parse_object`, or null if `text` is not exactly one object."""
    is_valid = _is_valid_parse(text, parsed, lambda sentinel: sentinel[fields.names[0]])
    return F.when(is_valid, F.get(parsed["values"], 1))


def is_json(text: Column) -> Column:
    """Return true if `text` is exactly one well-formed JSON value of any type."""
    return _is_valid_parse(
        text, _parse_with_sentinels(text, TEXT), lambda sentinel: sentinel
    )


def is_array_of_objects(text: Column) -> Column:
    """Return true if `text` is exactly one well-formed JSON array containing only objects."""

    def is_valid_array(result: Column) -> Column:
        is_valid = _is_valid_parse(
            text, result, lambda sentinel: F.get(sentinel, 0)["seal"]
        )
        return is_valid & or_false(F.forall(F.get(result["values"], 1), F.isnotnull))

    parsed = _parse_with_sentinels(
        text, ArrayType(schema(seal=TEXT)), '[{"seal":', "}]"
    )
    return F.exists(F.array(parsed), is_valid_array)


def _tag_strings(text: Column) -> Column:
    """Prefix all JSON strings, including keys, so "1" and 1 stay distinct when read as strings."""
    return F.regexp_replace(text, _STRING_LITERAL, f'"{_STRING_TAG}$1"')


def scalar_text(text: Column, key: str, value: Column) -> Column:
    """Return `value`, parsed from `key` of the object `text`, or null for an array or object."""
    tagged_key = _STRING_TAG + key
    tagged_value = F.from_json(_tag_strings(text), schema(**{tagged_key: TEXT}))[
        tagged_key
    ]
    looks_nested = value.startswith("{") | value.startswith("[")
    return F.when(~looks_nested, value).when(
        tagged_value.startswith(_STRING_TAG), value
    )


def key_types(text: Column) -> Column:
    """Return a (`field`, `json_type`) struct per top-level key, in order, including duplicates."""

    def describe_entry(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == _STRING_TAG, "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        field = F.substr(entry["key"], F.lit(len(_STRING_TAG) + 1))
        return F.struct(field.alias("field"), json_type.alias("json_type"))

    entries = F.map_entries(F.from_json(_tag_strings(text), "map<string,string>"))
    return F.transform(entries, describe_entry)
