"""Strict parsing of text that must be exactly one JSON object or value."""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Random, so that producers cannot forge the wrapper around the input text.
_SENTINEL = secrets.token_hex(8)

# Matches Spark's formatting of a JSON float that is read into a string field.
_SPARK_DOUBLE_PATTERN = r'\A(?:-?\d++\.\d++(?:E-?\d++)?|"-?Infinity")\z'

# Capture everything up to the next float or -0 field value (skipping strings), then that value.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLOAT_PATTERN = r"(?:-?\d++[.eE][-+.eE\d]*+|-0\b)"
_NEXT_FLOAT_FIELD_PATTERN = rf'\G((?:[^":]++|{_JSON_STRING_PATTERN}|:(?!\s*+{_FLOAT_PATTERN}))*+:\s*+)({_FLOAT_PATTERN})'


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse the text as a struct, or return null unless it is one JSON object matching the schema.

    Binary input is decoded as UTF-8, with invalid bytes replaced by U+FFFD.

    ``from_json`` ignores anything after the first value and returns partial results when
    a field has the wrong type. The text is therefore wrapped in an array between two
    random sentinels. It was consumed in full as a single element only if the parser reports
    no error and finds both sentinels in the same array with one element between them.
    """
    sentinel_schema = StructType(list(schema)).add("seal", StringType())

    def drop_sentinel_field(item: Column) -> Column:
        fields = [item[name].alias(name) for name in schema.names]
        return F.when(item.isNotNull(), F.struct(*fields))

    return _parse_with_sentinel(
        text, sentinel_schema, lambda item: item["seal"], drop_sentinel_field
    )


def parse_json_value(text: Column) -> Column:
    """Parse the text as a variant, or return null unless it is exactly one JSON value.

    Float fields are returned as strings to preserve their original formatting.
    """

    def parse_variant(text: Column) -> Column:
        return _parse_with_sentinel(
            text, VariantType(), get_sentinel, lambda item: item
        )

    def get_sentinel(item: Column) -> Column:
        return F.try_variant_get(item, "$.seal", "string")

    return F.when(parse_variant(text).isNotNull(), parse_variant(_quote_floats(text)))


def _parse_with_sentinel(
    text: Column, data_type: DataType, get_sentinel: Callable, get_result: Callable
) -> Column:
    sentinel_json = f'{{"seal":"{_SENTINEL}"}}'
    wrapped = F.concat(
        F.lit(f'{{"items":[{sentinel_json},'),
        text.cast("string"),
        F.lit(f",{sentinel_json}]}}"),
    )
    wrapper_schema = (
        StructType().add("items", ArrayType(data_type)).add("corrupt", StringType())
    )

    def extract_payload(parsed: Column) -> Column:
        first, item, last = (F.get(parsed["items"], index) for index in range(3))
        has_sentinels = (get_sentinel(first) == _SENTINEL) & (
            get_sentinel(last) == _SENTINEL
        )
        is_valid = (
            parsed["corrupt"].isNull() & (F.size(parsed["items"]) == 3) & has_sentinels
        )
        return F.when(is_valid, get_result(item))

    # Bind the result to a lambda argument so the JSON is parsed once, not once per reference.
    return F.transform(
        F.array(F.from_json(wrapped, wrapper_schema, _JSON_OPTIONS)), extract_payload
    )[0]


def _quote_floats(text: Column) -> Column:
    return F.regexp_replace(text.cast("string"), _NEXT_FLOAT_FIELD_PATTERN, '$1"$2"')


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Add ``output_col``, containing the text parsed with ``parse_json_object``.

    Numbers in string fields keep their original formatting. Spark would render ``1.50``
    as ``1.5`` and ``-0`` as ``0``, so the rare objects that contain such numbers are
    reparsed with those numbers quoted.
    """
    parsed = F.col("_object")
    text = text.cast("string")
    needs_reparse = _contains_float_string(parsed, schema) | (
        text.contains("-0") & text.rlike(r":\s*-0\b")
    )
    reparsed = F.from_json(_quote_floats(text), schema)
    lossless = F.when(parsed.isNotNull() & needs_reparse, reparsed).otherwise(parsed)
    # The number check gets codegen as a separate column; inside the generator it would not.
    parsed_df = df.withColumn("_object", parse_json_object(text, schema)).withColumn(
        "_object", lossless
    )
    # The generator blocks predicate pushdown, so downstream filters do not reparse the text.
    return parsed_df.select(*df.columns, F.explode(F.array(parsed)).alias(output_col))


def _contains_float_string(value: Column, data_type: DataType) -> Column:
    """Check whether any string in a nested value looks like a float formatted by Spark."""
    if isinstance(data_type, StructType):
        field_checks = [
            _contains_float_string(value[field.name], field.dataType)
            for field in data_type
        ]
        return reduce(or_, field_checks, F.lit(False))
    if isinstance(data_type, ArrayType):
        has_float = F.exists(
            value, lambda item: _contains_float_string(item, data_type.elementType)
        )
        # Lambdas are interpreted per element. Pre-checking the concatenated strings avoids
        # that cost for most arrays.
        string_arrays = _extract_string_fields(value, data_type.elementType)
        return (
            has_float
            if string_arrays is None
            else _may_contain_float(F.concat_ws("", *string_arrays)) & has_float
        )
    if isinstance(data_type, MapType):
        return F.exists(
            F.map_values(value),
            lambda item: _contains_float_string(item, data_type.valueType),
        )
    if isinstance(data_type, StringType):
        # Letters sort after ":". These cheap checks skip the regex for nearly all values.
        return (
            (value < ":")
            & _may_contain_float(value)
            & value.rlike(_SPARK_DOUBLE_PATTERN)
        )
    return F.lit(False)


def _extract_string_fields(items: Column, data_type: DataType) -> list[Column] | None:
    """Return one string array per leaf field of the elements, or None if any is not a string."""
    if not isinstance(data_type, StructType):
        return [items] if isinstance(data_type, StringType) else None
    field_arrays = [
        _extract_string_fields(items[field.name], field.dataType) for field in data_type
    ]
    return (
        None
        if None in field_arrays
        else [array for arrays in field_arrays for array in arrays]
    )


def _may_contain_float(text: Column) -> Column:
    return text.contains(".") | text.contains("Infinity")
