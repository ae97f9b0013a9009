"""Control totals for reconciling a migrated table against its source export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.columns import named
from cardledger.functions.money import coalesce_zero
from cardledger.migration.conform import ERRORS_COLUMN


def compute_control_totals(
    export: DataFrame,
    stored: DataFrame,
    position_col: str,
    group_col: str,
    amount_col: str,
) -> DataFrame:
    """Reconcile row counts and the decimal column `amount_col` for each exported value of `group_col`.

    In a correct migration, `exported_rows` equals both `stored_rows` and the sum of `missing_amounts` (exported
    as null), `rejected_amounts` (failed conversion) and `stored_amounts`. `total_amount` sums the stored amounts.
    """
    source = export.select(
        named(position_col),
        named(group_col),
        named(amount_col).isNull().alias("_missing"),
    )
    is_rejected = F.array_contains(F.split(ERRORS_COLUMN, ","), amount_col)
    target = stored.select(
        named(position_col),
        is_rejected.alias("_rejected"),
        named(amount_col).alias("_amount"),
    )
    is_stored = F.col("_rejected").isNotNull()
    return (
        source.join(target, [position_col], "left")
        .groupBy(named(group_col))
        .agg(
            F.count("*").alias("exported_rows"),
            F.count_if(is_stored).alias("stored_rows"),
            F.count_if(is_stored & F.col("_missing")).alias("missing_amounts"),
            F.count_if("_rejected").alias("rejected_amounts"),
            F.count("_amount").alias("stored_amounts"),
            coalesce_zero(F.sum("_amount"))
            .cast(f"decimal(38,{stored.schema[amount_col].dataType.scale})")
            .alias("total_amount"),
        )
    )
