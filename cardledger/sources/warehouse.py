"""Access to the issuer's tables by name, regardless of where they are stored."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cardledger.functions.columns import validate_schema
from cardledger.session import run_concurrently
from cardledger.sinks.folders import Folder
from cardledger.sinks.scratch import new_scratch_path
from cardledger.sinks.tables import StoredTable
from cardledger.sources.schemas import SCHEMAS

# The tables that jobs modify, mapped to the partition columns of their stored copies.
MAINTAINED_TABLE_PARTITIONS = {
    "client_dim": [],
    "program_month": ["month_year"],
    "report_month": ["month_year"],
}


@dataclass(frozen=True)
class Warehouse:
    """Resolves the tables that jobs read and write.

    Attributes:
        folder: read-only directory of source tables, each a file or directory named `<name>.parquet`.
        store: directory for copies of the tables that jobs modify. A copy takes precedence over its source.
        catalog_tables: the catalog names of source tables that live in another database, such as
            `{"companies": "crm.companies"}`.
        underlying: for a dry run, the base warehouse to read from, including its stored copies.
    """

    spark: SparkSession
    folder: str
    store: str | None = None
    catalog_tables: Mapping[str, str] = field(default_factory=dict)
    underlying: Self | None = None
    _checked: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, spark: SparkSession, tables: "Tables") -> Self:
        """Create a warehouse from a source directory, or return `tables` if it is already a warehouse."""
        return tables if isinstance(tables, cls) else cls(spark, tables)

    @classmethod
    def with_scratch_store(cls, spark: SparkSession, tables: "Tables") -> Self:
        """Return a dry-run warehouse that redirects all writes to a new scratch directory."""
        base_warehouse = cls.of(spark, tables)
        return replace(
            base_warehouse,
            store=new_scratch_path(spark, "store"),
            underlying=base_warehouse,
        )

    def table(self, name: str) -> DataFrame:
        """Return a table's current rows. A source table's schema is validated on first access; see `check`."""
        if self._has_copy(name):
            return self.stored(name).read()
        if self.underlying:
            return self.underlying.table(name)
        self.check(name)
        if name in self.catalog_tables:
            df = self.spark.table(self.catalog_tables[name])
        else:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(self._source_path(name))
        return df.to(SCHEMAS[name])

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the current rows of each named table."""
        self.check(*names)
        return [self.table(name) for name in names]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over a source table's existing and future files."""
        # By default Spark ignores files that are more than a week older than the newest one.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Folder(self.spark, self._source_path(name)).exists():
            return reader.parquet(self._source_path(name))
        # The file stream source rejects a single file path, but accepts a glob that matches one file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def check(self, *names: str) -> None:
        """Raise `SchemaMismatchError` unless the named tables have their declared columns and types."""
        unvalidated_names = [
            name
            for name in names
            if name not in self._checked and not self._has_copy(name)
        ]
        if self.underlying:
            self.underlying.check(*unvalidated_names)
        elif unvalidated_names:
            run_concurrently(
                self.spark,
                *(partial(self._check_source, name) for name in unvalidated_names),
            )
        self._checked.update(unvalidated_names)

    def stored(self, name: str) -> StoredTable:
        """Return the `StoredTable` for a maintained table, whether or not it has been written yet."""
        if self.store is None:
            raise ValueError(f"changing {name} needs a warehouse with a store folder")
        return StoredTable(
            self.spark,
            f"{self.store}/{name}",
            SCHEMAS[name],
            MAINTAINED_TABLE_PARTITIONS[name],
        )

    def stored_copy(self, name: str) -> StoredTable:
        """Like `stored`, but first copies the source table into the store if it is not there yet."""
        table = self.stored(name)
        if not table.exists():
            table.replace(self.table(name).hint("rebalance", *table.partition_by))
        return table

    def _check_source(self, name: str) -> None:
        if name in self.catalog_tables:
            df = self.spark.table(self.catalog_tables[name])
        else:
            df = self.spark.read.parquet(self._source_path(name))
            # An ID partition column is inferred as the narrowest type that fits, but is read as its declared type.
            int_id_columns = [
                column
                for column, dtype in df.dtypes
                if dtype == "int" and column.endswith("_id")
            ]
            df = (
                df.withColumns(
                    {column: df[column].cast("bigint") for column in int_id_columns}
                )
                if int_id_columns
                else df
            )
        validate_schema(df, SCHEMAS[name], name)

    def _has_copy(self, name: str) -> bool:
        return (
            self.store is not None
            and name in MAINTAINED_TABLE_PARTITIONS
            and self.stored(name).exists()
        )

    def _source_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


# Input to a predefined query: a directory of source tables, or a warehouse that may also have stored copies.
Tables = str | Warehouse


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read one table by name."""
    return Warehouse.of(spark, tables).table(name)


def read_tables(spark: SparkSession, tables: Tables, *names: str) -> list[DataFrame]:
    """Read several tables by name."""
    return Warehouse.of(spark, tables).tables(*names)
