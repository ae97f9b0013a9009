"""Convert exported text to typed values. Invalid values become null instead of failing the job.

Spark's casts are more permissive than the source types: they accept '1e3' as a decimal, 'NaN' as a float
and '2019' as a date. Values are therefore validated against a regex before being cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.functions.text import INTEGER_PATTERN, matches_pattern
from cardledger.migration.declarations import (
    FIXED_DECIMALS,
    ColumnDeclaration,
    TypeFamily,
)

MAX_PRECISION = 38
MAX_UNSIGNED_BIGINT = "18446744073709551615"

_DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(\.[0-9]+)?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Valid value format for each type family.
VALUE_PATTERNS = {
    TypeFamily.INTEGER: INTEGER_PATTERN,
    TypeFamily.DECIMAL: _DECIMAL_PATTERN,
    TypeFamily.FLOAT: f"{_DECIMAL_PATTERN}([eE]{INTEGER_PATTERN})?",
    TypeFamily.DATE: _DATE_PATTERN,
    TypeFamily.TIMESTAMP: rf"{_DATE_PATTERN} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{{1,6}})?",
    TypeFamily.BIT: "[01]",
}

# Sentinel values that some source systems use for a missing date.
ZERO_DATE_PATTERNS = {
    TypeFamily.DATE: "0000-00-00",
    TypeFamily.TIMESTAMP: r"0000-00-00 00:00:00(\.0+)?",
}

# Integers and floats are widened to 64 bits regardless of their declared width.
_TARGET_TYPES = {
    TypeFamily.TEXT: "string",
    TypeFamily.BLOB: "string",
    TypeFamily.BINARY: "binary",
    TypeFamily.INTEGER: "bigint",
    TypeFamily.FLOAT: "double",
    TypeFamily.TIMESTAMP: "timestamp_ntz",
    TypeFamily.DATE: "date",
    TypeFamily.BIT: "boolean",
    TypeFamily.JSON: "variant",
}


def target_type(column: ColumnDeclaration) -> str:
    """Return the Spark type that can represent every value of the source type, up to 38 digits."""
    if column.family is TypeFamily.DECIMAL:
        precision, scale = FIXED_DECIMALS.get(
            column.source_type, (column.precision, column.scale)
        )
        return f"decimal({min(precision, MAX_PRECISION)},{min(scale, MAX_PRECISION)})"
    if column.unsigned and column.source_type == "bigint":
        return "decimal(20,0)"
    return _TARGET_TYPES[column.family]


def cast_to_target_type(raw_value: Column, column: ColumnDeclaration) -> Column:
    """Cast a raw value to its target type, or to null if it is invalid. Strings are never truncated."""
    text = raw_value.cast("string")
    match column.family:
        case TypeFamily.TEXT:
            return (
                text
                if column.length is None
                else F.when(F.length(text) <= column.length, text)
            )
        case TypeFamily.BLOB:
            return F.hex(raw_value)
        case TypeFamily.BINARY:
            return raw_value.cast("binary")
        case TypeFamily.JSON:
            return F.try_parse_json(text)

    value = F.trim(text).try_cast(target_type(column))
    is_valid = matches_pattern(text, VALUE_PATTERNS[column.family])
    if column.family is TypeFamily.FLOAT:
        is_valid &= F.abs(value) < float("inf")
    if column.family is TypeFamily.INTEGER and column.unsigned:
        is_valid &= value.between(0, F.lit(MAX_UNSIGNED_BIGINT).cast("decimal(20,0)"))
    return F.when(is_valid, value)


def has_value(raw_value: Column, column: ColumnDeclaration) -> Column:
    """Return whether the raw value is neither null nor a zero date."""
    if column.family in ZERO_DATE_PATTERNS:
        return raw_value.isNotNull() & ~matches_pattern(
            raw_value.cast("string"), ZERO_DATE_PATTERNS[column.family]
        )
    return raw_value.isNotNull()
