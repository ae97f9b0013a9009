"""Tables accessed through the Spark catalog: external databases and temporary views."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardledger.sinks.scratch import new_scratch_path


@contextmanager
def scratch_database(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[str]:
    """Copy tables into a temporary catalog database, yield its name, and drop it on exit.

    The database is backed by Parquet files in scratch storage rather than a database server.
    """
    database_name = f"cardledger_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database_name} LOCATION :location",
        args={"location": new_scratch_path(spark, "database")},
    )
    try:
        for table_name, df in tables.items():
            df.write.format("parquet").saveAsTable(f"{database_name}.{table_name}")
        yield database_name
    finally:
        spark.sql(f"DROP DATABASE {database_name} CASCADE")


@contextmanager
def staged(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Register DataFrames as temporary views for the duration of a block, replacing views with the same names.

    DataFrames created inside the block remain usable after the views are dropped.
    """
    try:
        for view_name, df in tables.items():
            df.createOrReplaceTempView(view_name)
        yield
    finally:
        for view_name in tables:
            spark.catalog.dropTempView(view_name)
