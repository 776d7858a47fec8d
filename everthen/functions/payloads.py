"""Strict parsing of JSON payloads. Invalid input produces null instead of raising an error."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    is_variant_null,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    schema_of_variant,
    substring,
    timestamp_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from everthen.functions.times import to_micros

# Without this session setting, Spark treats a member as missing if its value contains duplicate keys.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRICT_JSON |= dict.fromkeys(
    ["maxNumLen", "maxNestingDepth", "maxStringLen"], str(2**31 - 1)
)
_END_SENTINEL = "_end_mark"
_OFFSET_INTERVAL_TYPE = "interval hour to minute"

# The date-time grammar of RFC 3339, section 5.6.
_HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_RFC_3339 = rf"\A(\d{{4}}-\d\d-\d\d[Tt]{_HOUR_AND_MINUTE}:(?:[0-5]\d|60)(?:\.\d+)?)(?:[Zz]|[+-]{_HOUR_AND_MINUTE})\z"


def with_json_members(
    df: DataFrame,
    name: str,
    payload: Column,
    string_fields: Iterable[str],
    variant_fields: Iterable[str],
) -> DataFrame:
    """Parse the given fields into struct column `name`, which is null unless the payload is one complete JSON object.

    Spark stops parsing after the first value and would accept trailing content. To detect this, the payload is
    parsed as the first element of an array and must be followed by a sentinel holding the payload's hash.
    """
    fields = {
        **dict.fromkeys(string_fields, StringType()),
        **dict.fromkeys(variant_fields, VariantType()),
    }
    schema = StructType([StructField(*field) for field in fields.items()]).add(
        _END_SENTINEL, LongType()
    )
    sentinel = xxhash64(payload)
    wrapped = concat(
        lit("["),
        payload,
        lit(f',{{"{_END_SENTINEL}":'),
        sentinel.cast("string"),
        lit("}]"),
    )
    # Using a generator stops Spark from inlining the parse into each predicate of a downstream filter.
    parsed_df = df.withColumn(
        name, explode(array(from_json(wrapped, ArrayType(schema), _STRICT_JSON)))
    )
    return parsed_df.withColumn(
        name, when(get(name, 1)[_END_SENTINEL] == sentinel, get(name, 0))
    )


def has_json_value(variant: Column) -> Column:
    """Check that a variant is neither missing nor JSON null."""
    return variant.isNotNull() & ~is_variant_null(variant)


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 string to a UTC timestamp. The offset is parsed separately, as Spark caps offsets at 18 hours.

    Timestamps cannot represent a leap second at the end of a UTC day, so it is clamped to that day's last microsecond.
    """
    local_text = replace(regexp_extract(text, _RFC_3339, 1), lit("t"), lit("T"))
    local_time = regexp_replace(local_text, ":60.*", ":59.999999").try_cast(
        "timestamp_ntz"
    )
    parsed_offset = right(text, lit(6)).try_cast(_OFFSET_INTERVAL_TYPE)
    offset = when(
        text.endswith("Z") | text.endswith("z"), lit("0:00").cast(_OFFSET_INTERVAL_TYPE)
    ).otherwise(parsed_offset)
    minute_of_day = pmod(
        (substring(text, 12, 5).try_cast(_OFFSET_INTERVAL_TYPE) - offset).cast("int"),
        24 * 60,
    )
    return when(
        (substring(text, 18, 2) != "60") | (minute_of_day == 24 * 60 - 1),
        local_time - offset,
    )


def _variant_type_pattern(dtype: DataType) -> str:
    """Return a regex matching the variant types that are compatible with `dtype`."""
    if isinstance(dtype, IntegralType):
        return "BIGINT"
    if isinstance(dtype, NumericType):
        return r"(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))"
    if isinstance(dtype, BooleanType):
        return "BOOLEAN"
    if isinstance(dtype, ArrayType):
        return f"ARRAY<(VOID|{_variant_type_pattern(dtype.elementType)})>"
    return "OBJECT<.*>" if isinstance(dtype, (StructType, MapType)) else "STRING"


def cast_variant_strict(variant: Column, dtype: DataType) -> Column:
    """Cast a variant to `dtype`. The JSON type must match: "7" is not a number and 7.5 is not an integer."""
    if isinstance(dtype, TimestampNTZType):
        return parse_rfc3339(variant.try_cast("string"))
    if isinstance(dtype, TimestampType):
        return timestamp_micros(to_micros(parse_rfc3339(variant.try_cast("string"))))
    return when(
        schema_of_variant(variant).rlike(rf"(?s)\A{_variant_type_pattern(dtype)}\z"),
        variant.try_cast(dtype),
    )
