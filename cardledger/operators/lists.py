"""Explode delimited list columns into rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.nulls import all_not_null
from cardledger.functions.text import split_list


def explode_delimited_lists(
    df: DataFrame,
    keep_columns: Sequence[str],
    list_columns: Mapping[str, str],
    separator: str = ",",
) -> DataFrame:
    """Return one row per position present in every list, with `keep_columns` and a 1-based `item_no`.

    `list_columns` maps each list column to its output column name. The lists are zipped within each row,
    so there is no shuffle and duplicate rows are exploded independently.
    """
    arrays = [
        split_list(F.col(column), separator).alias(output_col)
        for column, output_col in list_columns.items()
    ]
    exploded = df.select(
        *keep_columns, F.posexplode(F.arrays_zip(*arrays)).alias("place", "items")
    )
    flattened = exploded.select(
        *keep_columns, (F.col("place") + 1).alias("item_no"), "items.*"
    )
    return flattened.filter(all_not_null(*list_columns.values()))
