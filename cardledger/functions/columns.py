"""Validate DataFrames against a declared schema and conform them to it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def named(name: str) -> Column:
    """Return the column with exactly this name, quoted so that dots are not parsed as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def validate_schema(df: DataFrame, schema: StructType, table: str) -> None:
    """Raise `SchemaMismatchError` listing every column of `schema` that is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, in order and cast to its types. Missing columns are filled with null."""
    existing_columns = set(df.columns)
    values = (
        named(name) if name in existing_columns else F.lit(None)
        for name in schema.names
    )
    return df.select(
        [
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(values, schema)
        ]
    )
