"""Migration job for a single exported table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from cardledger.functions.columns import SchemaMismatchError
from cardledger.migration.conform import (
    ERRORS_COLUMN,
    find_constraint_violations,
    build_migrated_table,
    get_rejected_values,
)
from cardledger.migration.declarations import TableDeclaration, unquoted
from cardledger.outcome import reported
from cardledger.session import run_concurrently
from cardledger.sinks.versions import VersionedFolder


@dataclass(frozen=True)
class MigrationResult:
    """The stored outputs of a migration: migrated rows, constraint violations and rejected values."""

    folder: str
    rows: DataFrame
    violations: DataFrame
    rejects: DataFrame


def run_migration(
    export_df: DataFrame,
    table: TableDeclaration,
    target_path: str,
    clock: datetime | None = None,
) -> MigrationResult:
    """Create or replace the typed table at `target_path`.

    Rows that violate a key or not-null constraint are reported but still loaded. Values that fail type
    conversion are stored as null and their raw text is retained, so no data is lost. The `rows`,
    `violations` and `rejects` subfolders are published atomically as a new version.

    Raises:
        JobFailed: wraps the underlying error, such as an undeclared column in the export.
    """
    spark = export_df.sparkSession

    def write_and_reload(df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    with reported(f"migration to {target_path}"):
        export_df = export_df.toDF(*map(unquoted, export_df.columns))
        _validate_column_names(export_df, table)
        with VersionedFolder(spark, target_path).publish() as folder:
            rows, violations, rejects = run_concurrently(
                spark,
                lambda: write_and_reload(
                    build_migrated_table(export_df, table, clock), f"{folder}/rows"
                ),
                lambda: write_and_reload(
                    find_constraint_violations(export_df, table), f"{folder}/violations"
                ),
                lambda: write_and_reload(
                    get_rejected_values(export_df, table), f"{folder}/rejects"
                ),
            )
        return MigrationResult(folder, rows, violations, rejects)


def _validate_column_names(export_df: DataFrame, table: TableDeclaration) -> None:
    declared = {column.name for column in table.columns}
    if table.position not in export_df.columns:
        raise SchemaMismatchError(
            f"the export lacks its position column {table.position}"
        )
    if undeclared := sorted(set(export_df.columns) - declared - {table.position}):
        raise SchemaMismatchError(
            f"the undeclared columns {', '.join(undeclared)} would be lost"
        )
    if reserved := sorted(declared & {table.position, ERRORS_COLUMN}):
        raise SchemaMismatchError(
            f"a declared column cannot be named {' or '.join(reserved)}"
        )
