"""Extract typed fields from parsed JSON. Unlike `variant_get`, these functions never coerce types."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_kind(text: Column, parsed: Column) -> Column:
    """Classify JSON as 'object', 'array' or 'scalar'; 'missing' if the text is null, 'malformed' if parsing failed."""
    return (
        F.when(text.isNull(), "missing")
        .when(parsed.isNull(), "malformed")
        .when(text.rlike(r"\A\s*\{"), "object")
        .when(text.rlike(r"\A\s*\["), "array")
        .otherwise("scalar")
    )


def get_json_string(parsed: Column, path: str) -> Column:
    """Return the field at `path` (e.g. '$.channel') if it is a string, otherwise null."""
    return _get_typed_field(parsed, path, "STRING")


def get_json_integer(parsed: Column, path: str) -> Column:
    """Return the field at `path` if it is an integer literal that fits in 64 bits, otherwise null."""
    return _get_typed_field(parsed, path, "BIGINT")


def get_json_array_length(parsed: Column, path: str) -> Column:
    """Return the length of the field at `path` if it is an array, otherwise null."""
    return F.array_size(F.try_variant_get(parsed, path, "array<variant>"))


def _get_typed_field(parsed: Column, path: str, data_type: str) -> Column:
    field = F.try_variant_get(parsed, path, "variant")
    return F.when(F.schema_of_variant(field) == data_type, field.try_cast(data_type))
