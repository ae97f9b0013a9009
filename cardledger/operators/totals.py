"""Append a blank separator row and total rows to report sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.money import strict_cast
from cardledger.operators.ordering import with_row_numbers
from cardledger.sinks.scratch import materialize

TOTAL_LABEL = "Total"

_SECTION = "_section"
_COPY = "_copy"


def with_total_rows(
    details: DataFrame,
    order: Sequence[str],
    group_col: str,
    sum_columns: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Build a sheet: detail rows sorted by `order`, one blank row, then one total row per `group_col` value.

    Total rows have 'Total' in `label_col`, the sums of `sum_columns` and nulls elsewhere. There is no
    grand total. `order` must include `group_col`, which sorts the total rows. Two columns are prepended:
    a 1-based `row_no`, and `row_kind`, which is 'detail', 'blank' or 'total'.
    """
    columns = details.columns
    dtypes = dict(details.dtypes)
    # Materialized ids break ties between duplicate rows, so that even a long run of them can be split into slices.
    details = materialize(
        details.withColumn(_COPY, F.monotonically_increasing_id()), "sheet-details"
    )
    blank_row = details.sparkSession.range(1, numPartitions=1).select()
    totals = details.groupBy(group_col).agg(
        F.lit(TOTAL_LABEL).alias(label_col),
        *(
            strict_cast(F.sum(column), dtypes[column]).alias(column)
            for column in sum_columns
        )
    )
    sheet = (
        _section(details, 1, "detail")
        .unionByName(_section(blank_row, 2, "blank"), allowMissingColumns=True)
        .unionByName(_section(totals, 3, "total"), allowMissingColumns=True)
    )
    numbered = with_row_numbers(sheet, "row_no", [_SECTION, *order, _COPY])
    # The sort before writing scans the sheet twice, so materialize it to avoid recomputing the row numbers.
    return materialize(numbered.select("row_no", "row_kind", *columns), "sheet")


def _section(df: DataFrame, section_no: int, row_kind: str) -> DataFrame:
    return df.withColumns({_SECTION: F.lit(section_no), "row_kind": F.lit(row_kind)})
