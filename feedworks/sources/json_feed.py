"""Parse JSON arrays of objects against a declared schema, field by field.

A file is valid only if it consists of exactly one array of objects. A value of the wrong type
nulls only that field. To allow this, fields are read as variants, because Spark's typed JSON
reader coerces any value to a string and is lenient about dates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from feedworks.functions.common import evaluate_once
from feedworks.functions.dates import parse_iso_date

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
# A random token that will not collide with any file's contents.
_SENTINEL = f"s{uuid.uuid4().hex}"

_ANY_OBJECT = MapType(StringType(), VariantType())

# Spark's type names for integer variants. Integers beyond 64 bits are reported as decimals.
_INTEGER = r"BIGINT|DECIMAL\((?:19|[23]\d),0\)"
# Captures the text before the next integer that exceeds decimal precision, then that integer.
_TO_LONG_INTEGER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!-?[1-9]\d{38,}+\s*+[,\]}])[-+.\deE]++)*+)(-?\d++)'


def parse_arrays(files: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Parse each ``body`` into a ``records`` array of untyped objects, or null if it is malformed.

    Each object is a struct of the schema's fields or, without a schema, a map that preserves the
    type of every value. Evaluate the result inside `deliveries.feed_read_context`.
    """
    record_type, sentinel_field = (
        (_ANY_OBJECT, _SENTINEL)
        if schema is None
        else (_to_variant_schema(schema), schema.names[0])
    )
    # A variant would round an oversized integer. Keep its digits as a string, or just its type.
    replacement = "$1 0" if schema is None else '$1"$2"'
    has_long_integer = F.col("body").rlike(r"[0-9]{39}")
    body = F.when(
        has_long_integer, F.regexp_replace("body", _TO_LONG_INTEGER, replacement)
    )

    # The parser stops after one value, so append a sentinel array to detect trailing content. It is
    # parsed as the second array only if the first one ends where the body does.
    prefix = F.lit(f'{{"{_SENTINEL}":[')
    suffix = F.lit(f',[{{"{sentinel_field}":"{_SENTINEL}"}}]]}}')
    wrapped_body = F.concat(prefix, body.otherwise(F.col("body")), suffix)
    envelope_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(ArrayType(record_type)))
        .add("unparsed", "string")
    )
    arrays = F.col("_parsed")[_SENTINEL]
    records = F.get(arrays, 0)
    sentinel_value = F.get(F.get(arrays, 1), 0)[sentinel_field].try_cast("string")
    is_valid = (
        (sentinel_value == _SENTINEL)
        & F.col("_parsed.unparsed").isNull()
        & ~F.exists(records, F.isnull)
    )
    return (
        files.withColumn(
            "_parsed",
            evaluate_once(F.from_json(wrapped_body, envelope_schema, _STRICT_JSON)),
        )
        .withColumn("records", F.when(is_valid, records))
        .drop("_parsed")
    )


def typed_columns(record: Column, schema: StructType) -> list[Column]:
    """Extract the schema's fields from one element of ``records`` as typed columns."""
    return [
        _cast_variant(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def _to_variant_schema(schema: StructType) -> StructType:
    return StructType([StructField(name, VariantType()) for name in schema.names])


def _cast_variant(value: Column, target_type: DataType) -> Column:
    actual_type = F.schema_of_variant(value)
    if isinstance(target_type, LongType):
        return F.when(actual_type == "BIGINT", value.try_cast(target_type))
    if isinstance(target_type, DateType):
        return parse_iso_date(value.try_cast("string"))
    if isinstance(target_type, StringType):
        return F.when(
            actual_type.rlike(rf"\A(?:STRING|{_INTEGER})\z"),
            value.try_cast(target_type),
        )
    if isinstance(target_type, ArrayType):
        elements = value.try_cast("array<variant>")
        return F.transform(
            elements, lambda element: _cast_variant(element, target_type.elementType)
        )
    if isinstance(target_type, StructType):
        variant_struct = value.try_cast(_to_variant_schema(target_type))
        fields = [
            _cast_variant(variant_struct[field.name], field.dataType).alias(field.name)
            for field in target_type
        ]
        return F.when(variant_struct.isNotNull(), F.struct(*fields))
    raise TypeError(
        f"JSON feeds cannot hold a field of type {target_type.simpleString()}"
    )


def field_types(objects_df: DataFrame, record_column: str) -> DataFrame:
    """Explode objects parsed without a schema into one row per value, with field and json_type.

    Nested members follow their parent, with paths like ``address.zip`` or ``tags[]``.
    """
    key, value = F.col("key"), F.col("value")

    def build_entry(suffix: Column | str, member: Column) -> Column:
        path = F.concat(key, F.lit(suffix))
        return F.struct(path.alias("field"), _json_type(member).alias("json_type"))

    fields = F.map_entries(value.try_cast(_ANY_OBJECT))
    elements = value.try_cast("array<variant>")
    entries = F.array(
        F.array(build_entry("", value)),
        F.transform(
            fields,
            lambda field: build_entry(F.concat(F.lit("."), field.key), field.value),
        ),
        F.transform(elements, lambda element: build_entry("[]", element)),
    )
    other_columns = objects_df.drop(record_column).columns
    values_df = objects_df.select(*other_columns, F.explode(record_column))
    return values_df.select(
        *other_columns, F.inline(F.flatten(F.array_compact(entries)))
    )


def declared_types(schema: StructType, prefix: str = "") -> dict[str, str]:
    """Map each field path, as named by `field_types`, to the json_type the schema expects."""
    json_type_names = {LongType: "integer", ArrayType: "array", StructType: "object"}
    expected_types = {}
    for field in schema:
        path = prefix + field.name
        data_type = field.dataType
        expected_types[path] = json_type_names.get(type(data_type), "string")
        if isinstance(data_type, StructType):
            expected_types |= declared_types(data_type, f"{path}.")
        elif isinstance(data_type, ArrayType):
            expected_types[f"{path}[]"] = json_type_names.get(
                type(data_type.elementType), "string"
            )
    return expected_types


def _json_type(value: Column) -> Column:
    type_name = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    type_mapping = {_INTEGER: "integer", "DECIMAL|DOUBLE": "number", "VOID": "null"}
    for spark_pattern, json_name in type_mapping.items():
        type_name = F.regexp_replace(type_name, rf"\A(?:{spark_pattern})", json_name)
    return F.lower(F.regexp_extract(type_name, "[A-Za-z]+", 0))
