"""Strict JSON decoding in the JVM.

``from_json`` stops after the first value and ignores the rest, so it accepts concatenated objects
and trailing garbage. To reject those, the input is wrapped in a two-element array with a sentinel:
the input's own hash, which the input cannot contain. The sentinel is parsed as the second element
only if the input was exactly one well-formed value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from broadsheet.functions.evaluation import let
from broadsheet.schemas import TEXT

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_IN_STRING = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"({_IN_STRING})"'
# Captures the text up to the next unquoted number, then the number. A number in key position stops the matching.
_NEXT_NUMBER = rf'\G((?:"{_IN_STRING}"|[^"\d-]++)*+)(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)'
# Matches number literals that Spark would reformat, such as 1.10 or 1e3.
_REFORMATTED_NUMBER = r'"\s*+:\s*+(?:-?\d++[.eE]|-0)'
# "7" and 7 parse to the same text. Prefixing strings with # and numbers with = lets the first character give the type.
_TYPE_BY_PREFIX = {
    "#": "string",
    "=": "number",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_NESTED_TYPE_MARKER = f'(")#({_IN_STRING}")|"=([^"]*+)"'


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct of string fields, returning null unless it is exactly one JSON object.

    Numbers and booleans keep their original formatting.
    """
    key = schema.names[0]
    return _parse_strict(
        _preserve_number_literals(text),
        schema,
        f'{{"{key}":"',
        '"}',
        lambda sentinel: sentinel[key],
        lambda v: v,
    )


def parse_object_array(text: Column, schema: StructType) -> Column:
    """Parse exactly one JSON array of objects, with the same rules as :func:`parse_object`."""
    return _parse_array(_preserve_number_literals(text), schema, schema.names[0])


def parse_member_array(text: Column) -> Column:
    """Parse ``text`` into one map of members per object, returning null unless it is exactly one array of objects.

    Values keep their JSON types. Read them with :func:`value_to_text`, :func:`value_json` and :func:`value_type`.
    """

    def normalize_keys(marked_map: Column) -> Column:
        entries = F.transform(
            F.map_entries(marked_map),
            lambda entry: F.struct(_strip_type_marker(entry["key"]), entry["value"]),
        )
        return F.map_from_entries(
            _deduplicate_keys(entries.cast("array<struct<key: string, value: string>>"))
        )

    marked_text = F.regexp_replace(
        F.regexp_replace(text, _STRING, '"#$1"'), _NEXT_NUMBER, '$1"=$2"'
    )
    return F.transform(
        _parse_array(marked_text, MapType(TEXT, TEXT), "seal"), normalize_keys
    )


def value_to_text(value: Column) -> Column:
    """Convert a member's value to text: strings are decoded, nulls stay null and other values become JSON."""
    has_type_marker = value.startswith("#") | value.startswith("=")
    return F.when(has_type_marker, _strip_type_marker(value)).otherwise(
        F.regexp_replace(value, _NESTED_TYPE_MARKER, "$1$2$3")
    )


def value_json(value: Column) -> Column:
    """Serialize a member's value as JSON, preserving the original number formatting."""
    non_string_json = F.coalesce(value_to_text(value), F.lit("null"))
    return F.when(
        value.startswith("#"), _quote_json_string(_strip_type_marker(value))
    ).otherwise(non_string_json)


def value_type(value: Column) -> Column:
    """Return the name of a member's JSON type."""
    type_expr = F.when(value.isNull(), "null")
    for prefix, type_name in _TYPE_BY_PREFIX.items():
        type_expr = type_expr.when(value.startswith(prefix), type_name)
    return type_expr


def build_json_object(members: Column) -> Column:
    """Build a JSON object string from a map of keys to JSON-encoded values."""
    pairs = F.transform(
        F.map_entries(members),
        lambda entry: F.concat_ws(
            ":", _quote_json_string(entry["key"]), entry["value"]
        ),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type."""
    return _parse_strict(
        text, TEXT, '"', '"', lambda sentinel: sentinel, lambda _: F.lit(True)
    ).isNotNull()


def add_members(object_text: Column, **members: Column) -> Column:
    """Append members to a well-formed JSON object without reformatting its existing content."""
    unclosed_json = F.regexp_extract(object_text, r"(?s)\A(.*)\}", 1)
    is_empty = object_text.rlike(r"\A\s*\{\s*\}")
    members_json = F.to_json(
        F.struct(*[value.alias(name) for name, value in members.items()])
    )
    return F.concat(
        unclosed_json,
        F.when(is_empty, "").otherwise(","),
        F.substr(members_json, F.lit(2)),
    )


def _preserve_number_literals(text: Column) -> Column:
    return F.when(
        text.rlike(_REFORMATTED_NUMBER), F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')
    ).otherwise(text)


def _quote_json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _strip_type_marker(text: Column) -> Column:
    return F.substr(text, F.lit(2))


def _deduplicate_keys(entries: Column) -> Column:
    """Deduplicate map entries by key, keeping the last occurrence."""

    def deduplicate(members: Column) -> Column:
        keys = members["key"]
        deduplicated = F.filter(
            members,
            lambda m, i: ~F.array_contains(
                F.slice(keys, i + 2, F.size(keys)), m["key"]
            ),
        )
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(members), members
        ).otherwise(deduplicated)

    return let(entries, deduplicate)


def _parse_array(text: Column, element_type: DataType, sentinel_key: str) -> Column:
    return _parse_strict(
        text,
        ArrayType(element_type),
        f'[{{"{sentinel_key}":"',
        '"}]',
        lambda sentinel: F.get(sentinel, 0)[sentinel_key],
        lambda values: F.when(
            F.forall(values, lambda value: value.isNotNull()), values
        ),
    )


def _parse_strict(
    text: Column,
    data_type: DataType,
    sentinel_prefix: str,
    sentinel_suffix: str,
    extract_sentinel: Callable[[Column], Column],
    build_result: Callable[[Column], Column],
) -> Column:
    def parse(json_text: Column) -> Column:
        sentinel = F.xxhash64(json_text).cast("string")
        wrapped_json = F.concat(
            F.lit("["),
            json_text,
            F.lit(f",{sentinel_prefix}"),
            sentinel,
            F.lit(f"{sentinel_suffix}]"),
        )
        return let(
            F.from_json(wrapped_json, ArrayType(data_type), _STANDARD_JSON),
            lambda pair: F.when(
                extract_sentinel(F.get(pair, 1)) == sentinel,
                build_result(F.get(pair, 0)),
            ),
        )

    return let(text, parse)
