"""Parse files that each contain one JSON array of objects, given as rows with a ``file_text`` column.

Parsing is all-or-nothing per file, so a truncated file never yields partial results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tierhouse.functions.json import (
    VARIANT_MAP_TYPE,
    STRICT_JSON_OPTIONS,
    allow_duplicate_keys,
    as_type,
    deduplicate_entries,
    parse_object_array,
    protect_numbers,
    extract_protected_number,
    restore_numbers,
)
from tierhouse.functions.quoting import make_unique_names
from tierhouse.functions.text import ascii_lower
from tierhouse.sources.files import read_text_files

# Only JSON strings can be cast to these types; protected numbers and the JSON text of other values cannot.
_TEMPORAL_TYPES = DateType | TimestampType | TimestampNTZType


def _explode(files_df: DataFrame, objects: Column) -> DataFrame:
    allow_duplicate_keys(files_df.sparkSession)
    passthrough_cols = [name for name in files_df.columns if name != "file_text"]
    # Derive all columns from the exploded rows so that downstream filters can't make Spark parse a file twice.
    exploded_df = files_df.select(
        *passthrough_cols,
        F.posexplode_outer(F.coalesce(objects, F.array(F.lit(None)))).alias(
            "at", "item"
        ),
    )
    has_item = F.col("item").isNotNull()
    return exploded_df.select(
        *passthrough_cols,
        (has_item | F.col("at").isNull()).alias("readable"),
        F.when(has_item, F.col("at") + 1).alias("item_no"),
        "item",
    )


def explode_files(files_df: DataFrame, object_type: StructType | MapType) -> DataFrame:
    """Return one row per object, with the file's other columns, ``item_no`` (1-based) and the object as ``item``.

    A file with no objects yields one row with a null item: ``readable`` is true for an empty array, and
    false for a file that isn't a valid JSON array of objects. Numbers remain encoded by ``protect_numbers``.
    """
    return _explode(
        files_df, parse_object_array(protect_numbers(F.col("file_text")), object_type)
    )


def explode_texts(files_df: DataFrame) -> DataFrame:
    """Like :func:`explode_files`, but return each object as a JSON string with its numeric literals preserved."""
    text = F.col("file_text")
    json_strings = F.from_json(
        protect_numbers(text), ArrayType(StringType()), STRICT_JSON_OPTIONS
    )
    items_df = _explode(files_df, F.when(object_count(text).isNotNull(), json_strings))
    return items_df.withColumn("item", restore_numbers(F.col("item")))


def object_count(text: Column) -> Column:
    """Count the objects in a file without decoding their fields. The count is null if the file is unreadable."""
    return F.array_size(parse_object_array(text, StructType()))


def build_parse_schema(schema: StructType) -> StructType:
    """Build a lenient parsing schema so that a type mismatch in one field doesn't invalidate the whole object."""

    def get_parse_type(data_type: DataType) -> DataType:
        return (
            StringType()
            if isinstance(data_type, StringType | NumericType | _TEMPORAL_TYPES)
            else VariantType()
        )

    return StructType(
        [StructField(field.name, get_parse_type(field.dataType)) for field in schema]
    )


def explode_fields(
    files_df: DataFrame, schema: StructType, any_case: bool = False
) -> DataFrame:
    """Run :func:`explode_files` to produce the items that :func:`typed_fields` expects.

    Field names match exactly by default. With ``any_case``, ASCII case is ignored and the last matching key is used.
    """
    if not any_case or not schema:
        return explode_files(files_df, build_parse_schema(schema))
    reversed_entries = {
        "_names": F.transform(
            F.reverse(F.map_keys("item")), lambda name: ascii_lower(name)
        ),
        "_values": F.reverse(F.map_values("item")),
    }
    values = [
        F.get(
            "_values",
            F.array_position("_names", field.name.encode().lower().decode()).cast("int")
            - 1,
        )
        .cast(field.dataType)
        .alias(field.name)
        for field in build_parse_schema(schema)
    ]
    items_df = explode_files(files_df, VARIANT_MAP_TYPE).withColumns(reversed_entries)
    return items_df.withColumn(
        "item", F.when(F.isnotnull("item"), F.struct(*values))
    ).drop(*reversed_entries)


def _cast_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return restore_numbers(value)
    if isinstance(data_type, NumericType):
        return extract_protected_number(value).try_cast(data_type)
    if isinstance(data_type, _TEMPORAL_TYPES):
        return value.try_cast(data_type)
    if isinstance(data_type, ArrayType | MapType | StructType | VariantType):
        value = F.from_json(
            restore_numbers(F.to_json(value)), VariantType(), STRICT_JSON_OPTIONS
        )
    return as_type(value, data_type)


def typed_fields(schema: StructType, taken: Sequence[str] = ()) -> list[Column]:
    """Cast an item from :func:`explode_fields` to ``schema``, using lowercase column names that avoid ``taken``.

    String fields keep strings unchanged and hold other values as JSON text, with numeric literals preserved. All
    other fields are null unless the value has the matching JSON type.
    """
    names = make_unique_names([*taken, *(name.lower() for name in schema.names)])[
        len(taken) :
    ]
    values = [
        _cast_value(F.col("item")[field.name], field.dataType) for field in schema
    ]
    return [value.alias(name) for value, name in zip(values, names, strict=True)]


def parse_objects(
    files_df: DataFrame, schema: StructType, any_case: bool = False
) -> DataFrame:
    """Parse the readable files into one row per object, keeping only the fields in ``schema``."""
    return (
        explode_fields(files_df, schema, any_case)
        .filter(F.isnotnull("item_no"))
        .select(*typed_fields(schema))
    )


def explode_field_values(files_df: DataFrame) -> DataFrame:
    """Return one row per top-level field of each object: the file's other columns, ``key`` and a variant ``value``."""
    items_df = _explode(
        files_df, parse_object_array(F.col("file_text"), VARIANT_MAP_TYPE)
    ).drop("readable", "item_no")
    return items_df.select("*", F.inline(deduplicate_entries(F.col("item")))).drop(
        "item"
    )


def read_json(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all objects from a folder of JSON array files using ``schema``."""
    return parse_objects(read_text_files(spark, folder), schema)
