"""Strict JSON parsing and typed accessors for the resulting ``variant`` values.

Values must have the requested JSON type: the string "35" is not a number, and 31.0 is not an integer.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

# Schemas for parsing objects with unknown field names.
VARIANT_MAP_TYPE = MapType(StringType(), VariantType())
STRING_MAP_TYPE = MapType(StringType(), StringType())

# Accept exactly standard JSON. By default, Spark allows some extensions and treats very long values as malformed.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}
# Spark builds variants recursively, and a stack overflow kills the executor. Treat deeper variants as malformed.
_MAX_VARIANT_DEPTH = 2000

# Generated randomly after the input was written, so it won't collide with input data.
_SENTINEL = f"z{secrets.token_hex(8)}"
# Each pattern resumes at the end of its previous match, skips the text to preserve, and matches one token to replace.
_NEXT_NUMBER = (
    # Java optimizes greedy character classes but not possessive ones, so use atomic groups to prevent backtracking.
    r'\G((?>[^"0-9-]*)(?>"(?>[^"\\]*)(?>\\.[^"\\]*)*+"[^"0-9-]*)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)
_NEXT_LONE_SURROGATE = r"\G((?:[^\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]|\\(?!u[dD][89a-fA-F]).)*+)\\u[dD][89a-fA-F]\p{XDigit}{2}"

# Maps Spark's type names for parsed JSON values to JSON types.
JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}

# A field's inferred type is the first entry compatible with the storage types of all its values.
_COMPATIBLE_STORAGE_TYPES = {
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
    "struct": ["OBJECT"],
    "array": ["ARRAY"],
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value. Spark rejects such objects by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def protect_numbers(text: Column) -> Column:
    """Encode JSON numbers as sentinel-prefixed strings, so Spark doesn't reformat them by converting to double."""
    return F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_SENTINEL}$2"')


def extract_protected_number(value: Column) -> Column:
    """Return the original literal of a number encoded by :func:`protect_numbers`, or null for other values."""
    return F.when(
        value.startswith(_SENTINEL), F.substr(value, F.lit(len(_SENTINEL) + 1))
    )


def restore_numbers(value: Column) -> Column:
    """Restore the original number literals in a string value encoded by :func:`protect_numbers`."""
    nested = F.when(
        value.contains(_SENTINEL),
        F.regexp_replace(value, f'"{_SENTINEL}([^"]*+)"', "$1"),
    )
    return F.coalesce(extract_protected_number(value), nested, value)


def _build_sentinel(
    data_type: DataType,
) -> tuple[DataType, str, Callable[[Column], Column]]:
    """Return ``data_type`` adapted to hold a sentinel, the sentinel's JSON, and a predicate that detects it."""
    if isinstance(data_type, ArrayType):
        item_type, sentinel_json, is_sentinel = _build_sentinel(data_type.elementType)
        return (
            ArrayType(item_type),
            f"[{sentinel_json}]",
            lambda value: is_sentinel(F.get(value, 0)),
        )
    sentinel_json = f'{{"{_SENTINEL}":true}}'
    if isinstance(data_type, VariantType):
        return (
            data_type,
            sentinel_json,
            lambda value: field_at(value, [_SENTINEL]).isNotNull(),
        )
    if isinstance(data_type, StructType):
        data_type = StructType(list(data_type)).add(_SENTINEL, BooleanType())
    return data_type, sentinel_json, lambda value: value[_SENTINEL].isNotNull()


def _replace_lone_surrogates(text: Column) -> Column:
    """Replace unpaired surrogate escapes with '?'. Spark does this too, but only after sorting an object's keys."""
    return F.when(
        text.contains("\\u"), F.regexp_replace(text, _NEXT_LONE_SURROGATE, "$1?")
    ).otherwise(text)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` to a lambda variable so it is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def parse_strict(
    text: Column,
    data_type: DataType,
    predicate: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Parse text as ``data_type``. Return null unless it is exactly one valid JSON value that satisfies ``predicate``.

    ``from_json`` alone stops after the first value and may return partial results for malformed input. To detect both,
    the text is placed in an array followed by a sentinel, inside an envelope with a corrupt-record column. The sentinel
    is the second element only if the text is exactly one value.
    """
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"}
    if "variant" in data_type.simpleString():
        options["maxNestingDepth"] = str(_MAX_VARIANT_DEPTH)
        text = _bind_once(text, _replace_lone_surrogates)
    item_type, sentinel_json, is_sentinel = _build_sentinel(data_type)
    envelope_schema = (
        StructType().add(_SENTINEL, ArrayType(item_type)).add("damage", StringType())
    )
    parsed = F.from_json(
        F.concat(F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}")),
        envelope_schema,
        options,
    )

    def unwrap(result: Column) -> Column:
        value = F.get(result[_SENTINEL], 0)
        return F.when(
            result["damage"].isNull()
            & is_sentinel(F.get(result[_SENTINEL], 1))
            & predicate(value),
            value,
        )

    return _bind_once(parsed, unwrap)


def parse_object(text: Column) -> Column:
    """Parse text as a variant. Return null unless it is exactly one valid JSON object."""
    return F.when(text.rlike(r"\A\s*+\{"), parse_strict(text, VariantType()))


def parse_object_array(text: Column, object_type: StructType | MapType) -> Column:
    """Parse a JSON array of objects. Return null unless the text is a valid array containing only objects."""
    return parse_strict(
        text,
        ArrayType(object_type),
        lambda objects: ~F.exists(objects, lambda item: item.isNull()),
    )


def deduplicate_entries(fields: Column) -> Column:
    """Return the (key, value) entries of a parsed object, keeping the last entry for each key."""
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)
    deduped = F.filter(
        entries,
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduped
    )


def field_at(value: Column, path: Sequence[str]) -> Column:
    """Return the variant at a nested field path, or SQL null if the path doesn't exist."""
    for name in path:
        # A JSON path lookup is faster than casting to a map, but can't express every field name.
        is_identifier = name.isidentifier()
        value = (
            F.try_variant_get(value, f"$.{name}", "variant")
            if is_identifier
            else value.try_cast(VARIANT_MAP_TYPE)[name]
        )
    return value


def storage_type(value: Column) -> Column:
    """Return a variant's Spark type name without type parameters, one of the keys of ``JSON_TYPES``."""
    return F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )


def common_type(storage_types: Column) -> Column:
    """Infer a field's type from an array of its non-null values' storage types, falling back to 'string'."""
    result = F.when(F.size(storage_types) == 0, "string")
    for name, compatible_types in _COMPATIBLE_STORAGE_TYPES.items():
        result = result.when(
            F.size(F.array_except(storage_types, F.lit(compatible_types))) == 0, name
        )
    return result.otherwise("string")


def column_type(field_type: str) -> str:
    """Map a :func:`common_type` result to a column type. Nested values are stored as JSON strings."""
    return "string" if field_type in ("struct", "array") else field_type


def json_type(value: Column) -> Column:
    """Return 'null', 'boolean', 'number', 'string', 'array' or 'object', or SQL null for a missing value."""
    return F.map_from_arrays(F.lit(list(JSON_TYPES)), F.lit(list(JSON_TYPES.values())))[
        storage_type(value)
    ]


def has_type(value: Column, expected_type: str) -> Column:
    """Check whether a variant's JSON type is ``expected_type``. Return null for a missing value."""
    return storage_type(value).isin(
        [name for name, kind in JSON_TYPES.items() if kind == expected_type]
    )


def as_integer(value: Column) -> Column:
    """Extract a 64-bit JSON integer as a bigint."""
    # Casting the JSON string is several times faster than casting the variant.
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.to_json(value).try_cast("bigint")
    )


def as_number(value: Column, data_type: DataType | str = "double") -> Column:
    """Extract a JSON number as a double or another fractional type."""
    # Serialized strings keep their quotes and cast to null. Spark also quotes infinite doubles, so cast those directly.
    double_fallback = F.when(
        F.schema_of_variant(value) == "DOUBLE", value.try_cast(data_type)
    )
    return F.coalesce(F.to_json(value).try_cast(data_type), double_fallback)


def as_string(value: Column) -> Column:
    """Extract a JSON string as a Spark string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Extract a JSON true or false as a boolean."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_type(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type`` if its JSON type is compatible. Dates and times are parsed from strings."""
    if isinstance(data_type, IntegralType):
        return as_integer(value).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return as_number(value, data_type)
    if isinstance(data_type, BooleanType):
        return as_boolean(value)
    if isinstance(data_type, ArrayType | MapType | StructType | VariantType):
        return value.try_cast(data_type)
    return as_string(value).try_cast(data_type)
