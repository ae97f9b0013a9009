"""Strict readers for the CSV files written by `cardledger.sinks.csv_files`."""

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cardledger.sinks.csv_files import CSV_FORMAT


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema, failing on any header or record that does not match it."""
    reader = spark.read.schema(schema).options(
        **CSV_FORMAT,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        columnPruning=False,
        # If unset, this defaults to NUL, which is then dropped from values that also contain a quote.
        charToEscapeQuoteEscaping='"',
        # Spark also reads `""` as null unless `nullValue` is set. Use a sentinel that never occurs in the data.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(path).to(schema.toNullable())


def read_sheet(
    spark: SparkSession, path: str, column_headers: Mapping[str, str]
) -> DataFrame:
    """Read a CSV export as string columns, mapping its headers back to column names."""
    schema = StructType(
        [StructField(header, StringType()) for header in column_headers.values()]
    )
    return read_csv(spark, path, schema).toDF(*column_headers)


def read_package_part(
    spark: SparkSession, path: str, part: str, column_headers: Mapping[str, str]
) -> DataFrame:
    """Read one part across all packages as string columns. The result is empty if no package has that part."""
    try:
        return read_sheet(spark, f"{path}/package=*/part={part}", column_headers)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame(
            [],
            StructType(
                [StructField(column, StringType()) for column in column_headers]
            ),
        )
