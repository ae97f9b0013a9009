"""CSV export and import of card records for exchange with external parties."""

from pyspark.sql import DataFrame, SparkSession

from cardledger.sinks.csv_files import write_csv
from cardledger.sinks.versions import VersionedFolder
from cardledger.sources.csv_files import read_csv
from cardledger.sources.schemas import SCHEMAS


def export_cards(cards: DataFrame, output_folder: str) -> str:
    """Publish all card columns as CSV partitioned by `month_year`, and return the output path."""
    with VersionedFolder(cards.sparkSession, output_folder).publish() as path:
        write_csv(cards.select(SCHEMAS["cards"].names), path, ["month_year"])
    return path


def import_cards(spark: SparkSession, path: str) -> DataFrame:
    """Read exported cards using the declared schema. A malformed record fails the read."""
    return read_csv(spark, path, SCHEMAS["cards"])
