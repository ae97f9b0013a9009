"""Apply a table's declared types, defaults, identity columns and key constraints to its export."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import named
from cardledger.functions.dates import timestamp_ntz_literal, day_start
from cardledger.functions.nulls import all_not_null
from cardledger.functions.text import join_true_labels
from cardledger.migration.conversions import cast_to_target_type, has_value, target_type
from cardledger.migration.declarations import (
    ColumnDeclaration,
    TypeFamily,
    TableDeclaration,
)
from cardledger.operators.joins import skew_lookup_join
from cardledger.operators.ordering import with_row_numbers

ERRORS_COLUMN = "errors"

_EXPORTED_COLUMN = "_exported"
_POSITION_COLUMN = "_place"


def conform_to_schema(export: DataFrame, table: TableDeclaration) -> DataFrame:
    """Cast the declared columns present in the export to their target types. No rows are dropped.

    A value that fails conversion becomes null, and its column name is listed in `errors`.
    """
    columns = _get_exported_columns(export, table.columns)
    presence = F.struct(
        *(
            has_value(named(column.name), column).alias(column.name)
            for column in columns
        )
    )
    values = (
        cast_to_target_type(named(column.name), column).alias(column.name)
        for column in columns
    )
    typed = export.select(table.position, *values, presence.alias(_EXPORTED_COLUMN))
    names = sorted(column.name for column in columns)
    cast_failures = {
        name: F.col(_EXPORTED_COLUMN)[name] & named(name).isNull() for name in names
    }
    return typed.withColumn(ERRORS_COLUMN, join_true_labels(cast_failures)).drop(
        _EXPORTED_COLUMN
    )


def summarize_conversion_errors(
    export: DataFrame, table: TableDeclaration
) -> DataFrame:
    """Return each exported column's value count, conversion failure count and first failure position."""

    def build_cast_result(column: ColumnDeclaration) -> Column:
        source_value = named(column.name)
        cast_failed = (
            has_value(source_value, column)
            & cast_to_target_type(source_value, column).isNull()
        )
        return F.struct(
            F.lit(column.name).alias("column_name"),
            F.lit(target_type(column)).alias("target_type"),
            has_value(source_value, column).alias("has_value"),
            F.when(cast_failed, named(table.position)).alias("lost_at"),
        )

    cast_results = export.select(
        F.inline(
            F.array(
                *map(build_cast_result, _get_exported_columns(export, table.columns))
            )
        )
    )
    return cast_results.groupBy("column_name", "target_type").agg(
        F.count_if("has_value").alias("exported_values"),
        F.count("lost_at").alias("flagged_values"),
        F.min("lost_at").alias("first_flagged_at"),
    )


def get_rejected_values(export: DataFrame, table: TableDeclaration) -> DataFrame:
    """Return the position, `column_name` and full `source_text` of every value that `conform_to_schema` rejects."""

    def build_rejection(column: ColumnDeclaration) -> Column:
        source_value = named(column.name)
        cast_failed = (
            has_value(source_value, column)
            & cast_to_target_type(source_value, column).isNull()
        )
        return F.when(
            cast_failed,
            F.struct(
                F.lit(column.name).alias("name"),
                source_value.cast("string").alias("text"),
            ),
        )

    rejections = F.array(
        *map(build_rejection, _get_exported_columns(export, table.columns))
    )
    named_rejections = rejections.cast(
        "array<struct<column_name:string,source_text:string>>"
    )
    return export.select(table.position, F.inline(named_rejections)).filter(
        all_not_null("column_name")
    )


def apply_defaults(
    rows: DataFrame, table: TableDeclaration, loaded_at: datetime | None = None
) -> DataFrame:
    """Add any missing declared columns, filled with their default values.

    Existing columns are unchanged, including their nulls. Every row gets the same load time:
    `loaded_at` if given, otherwise the current time.
    """
    load_time = timestamp_ntz_literal(loaded_at)
    missing_columns = [
        column for column in table.columns if column.name not in rows.columns
    ]
    return rows.select(
        "*",
        *(
            _default_value(column, load_time).alias(column.name)
            for column in missing_columns
        ),
    )


def assign_identity_columns(rows: DataFrame, table: TableDeclaration) -> DataFrame:
    """Add any missing identity columns, incrementing by 1 in export order."""
    missing_columns = [
        column for column in table.columns if column.name not in rows.columns
    ]
    starts = {
        column.name: column.identity_start
        for column in missing_columns
        if column.identity_start is not None
    }
    if not starts:
        return rows
    numbered = with_row_numbers(rows, _POSITION_COLUMN, [table.position], start=0)
    return numbered.withColumns(
        {name: F.col(_POSITION_COLUMN) + start for name, start in starts.items()}
    ).drop(_POSITION_COLUMN)


def build_migrated_table(
    export: DataFrame, table: TableDeclaration, loaded_at: datetime | None = None
) -> DataFrame:
    """Return the full typed table: the export's position column, every declared column and `errors`."""
    rows = apply_defaults(
        assign_identity_columns(conform_to_schema(export, table), table),
        table,
        loaded_at,
    )
    return rows.select(
        table.position, *(named(column.name) for column in table.columns), ERRORS_COLUMN
    )


def find_constraint_violations(export: DataFrame, table: TableDeclaration) -> DataFrame:
    """Return one row per exported row and violated constraint.

    The columns are the row's position, `violation`, `rows_sharing` (the number of rows with the duplicate key)
    and `columns` (the constraint's columns). Keys are compared after casting, so '007' duplicates '7', and null
    keys never count as duplicates. Constraints on columns missing from the export are not checked.
    """

    def is_exported(key: Sequence[ColumnDeclaration]) -> bool:
        return bool(key) and _get_exported_columns(export, key) == list(key)

    violations = []
    primary_key = table.named(*table.primary_key)
    if is_exported(primary_key):
        has_null_key = ~all_not_null(
            *(
                cast_to_target_type(named(key_col.name), key_col)
                for key_col in primary_key
            )
        )
        violations.append(
            (
                "primary_key_null",
                primary_key,
                _find_violating_rows(export, table, has_null_key),
            )
        )
        violations.append(
            (
                "primary_key_repeated",
                primary_key,
                _find_duplicate_keys(export, table, primary_key),
            )
        )
    for key in filter(is_exported, (table.named(*names) for names in table.unique)):
        violations.append(
            ("unique_repeated", key, _find_duplicate_keys(export, table, key))
        )
    for column in _get_exported_columns(export, table.columns):
        if not column.nullable:
            violations.append(
                (
                    "not_null",
                    [column],
                    _find_violating_rows(export, table, named(column.name).isNull()),
                )
            )

    no_violations = _label_violations(
        "", [], _find_violating_rows(export, table, F.lit(False))
    )
    return reduce(
        DataFrame.unionByName, starmap(_label_violations, violations), no_violations
    )


def _find_violating_rows(
    export: DataFrame, table: TableDeclaration, condition: Column
) -> DataFrame:
    return export.filter(condition).select(
        table.position, F.lit(None).cast("bigint").alias("rows_sharing")
    )


def _find_duplicate_keys(
    export: DataFrame, table: TableDeclaration, key: Sequence[ColumnDeclaration]
) -> DataFrame:
    """Return the position of each row with a duplicate key, and that key's row count as `rows_sharing`."""
    key_cols = {
        f"_key{index}": cast_to_target_type(named(column.name), column)
        for index, column in enumerate(key)
    }
    keyed = (
        export.withColumns(key_cols)
        .select(table.position, *key_cols)
        .filter(all_not_null(*key_cols))
    )
    duplicates = (
        keyed.groupBy(*key_cols)
        .agg(F.count("*").alias("rows_sharing"))
        .filter(F.col("rows_sharing") > 1)
    )
    return skew_lookup_join(
        keyed, duplicates, list(key_cols), "inner", table.position
    ).drop(*key_cols)


def _label_violations(
    violation: str, key: Sequence[ColumnDeclaration], rows: DataFrame
) -> DataFrame:
    position, rows_sharing = rows.columns
    columns = ",".join(column.name for column in key)
    return rows.select(
        position,
        F.lit(violation).alias("violation"),
        rows_sharing,
        F.lit(columns).alias("columns"),
    )


def _default_value(column: ColumnDeclaration, load_time: Column) -> Column:
    if column.family in (TypeFamily.TIMESTAMP, TypeFamily.DATE):
        temporal_defaults = {
            "now": load_time,
            "today": day_start(load_time),
            "sysdate": F.lit(None),
        }
        if column.default and column.default.lower() in temporal_defaults:
            return temporal_defaults[column.default.lower()].cast(target_type(column))
    if column.default is None or column.family in (TypeFamily.BINARY, TypeFamily.BLOB):
        return F.lit(None).cast(target_type(column))
    return cast_to_target_type(F.lit(column.default), column)


def _get_exported_columns(
    export: DataFrame, columns: Sequence[ColumnDeclaration]
) -> list[ColumnDeclaration]:
    exported_names = set(export.columns)
    return [column for column in columns if column.name in exported_names]
