"""JSON parsing with strict syntax validation and permissive type casting.

Only complete files are accepted. A value of the wrong type becomes null without affecting the rest of the record.
On its own, Spark's parser would ignore content after the first value, read the amount "12,50" as 1250, and drop an
entire array or cart because of one invalid element.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    posexplode_outer,
    size,
    struct,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillscope.functions.columns import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def record_count(content: Column) -> Column:
    """Return the element count if the content is a single complete JSON array of objects, otherwise null.

    The content is wrapped in an outer array and followed by a sentinel, which detects truncated or trailing
    content. The sentinel is unique per call, so it cannot collide with the data.
    """
    sentinel = f"end_{uuid.uuid4().hex}"
    wrapped_json = concat(lit("["), content, lit(f', [{{"{sentinel}": true}}]]'))

    def count_if_valid(parsed: Column) -> Column:
        records = get(parsed, 0)
        trailer = get(parsed, 1)
        is_valid = (
            (size(parsed) == 2)
            & get(trailer, 0)[sentinel]
            & forall(records, lambda x: x.isNotNull())
        )
        return when(is_valid, size(records)).cast("bigint")

    return let(
        from_json(
            wrapped_json,
            f"array<array<struct<{sentinel}: boolean>>>",
            _STRICT_JSON_OPTIONS,
        ),
        count_if_valid,
    )


def parse_records(
    files: DataFrame, json_array: Column, schema: StructType, *keep_cols: str
) -> DataFrame:
    """Explode each file's JSON array into typed rows, retaining ``keep_cols`` and adding ``record_no``."""
    # An outer explode stops the optimizer from inferring filters that would parse every file again.
    exploded = files.select(
        *keep_cols,
        posexplode_outer(from_json(json_array, "array<string>")).alias(
            "record_no", "text"
        ),
    )
    parsed = exploded.filter(col("record_no").isNotNull()).withColumn(
        "record", from_json("text", relax_type(schema))
    )
    return cast_to_schema(parsed.select(*keep_cols, "record.*", "record_no"), schema)


def relax_type(data_type: DataType) -> DataType:
    """Return the type to parse with, replacing decimals, arrays of structs and maps with strings."""
    match data_type:
        case DecimalType() | ArrayType(elementType=StructType()) | MapType():
            return StringType()
        case StructType():
            return StructType(
                [
                    StructField(field.name, relax_type(field.dataType))
                    for field in data_type
                ]
            )
    return data_type


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns parsed with `relax_type` to their declared types."""
    relaxed_fields = [
        field for field in schema if relax_type(field.dataType) != field.dataType
    ]
    return df.withColumns(
        {
            field.name: _cast_to_type(col(field.name), field.dataType)
            for field in relaxed_fields
        }
    )


def _cast_to_type(value: Column, data_type: DataType) -> Column:
    match data_type:
        case DecimalType():
            return value.try_cast(data_type)
        case ArrayType(elementType=StructType() as element_type):
            return when(
                value.startswith("["),
                _parse_collection(value, element_type, ArrayType, F.transform),
            )
        case MapType(keyType=key_type, valueType=value_type):
            return _parse_collection(
                value, value_type, partial(MapType, key_type), _transform_entries
            )
        case StructType():
            fields = (
                _cast_to_type(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return when(value.isNotNull(), struct(*fields))
    return value


def _transform_entries(entries: Column, change: Callable[[Column], Column]) -> Column:
    return transform_values(entries, lambda _, value: change(value))


def _parse_collection(
    text: Column,
    element_type: StructType,
    collection_type: Callable,
    transform: Callable,
) -> Column:
    """Parse an array or map in one pass, falling back to per-element parsing if any element is not an object."""
    relaxed_type = relax_type(element_type)
    fallback = transform(
        from_json(text, collection_type(StringType())),
        lambda x: from_json(x, relaxed_type),
    )
    parsed = coalesce(from_json(text, collection_type(relaxed_type)), fallback)
    return (
        parsed
        if relaxed_type == element_type
        else transform(parsed, lambda x: _cast_to_type(x, element_type))
    )
