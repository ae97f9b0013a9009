"""Build the report's table of contents by reading back the written outputs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.money import MONEY, money_sum
from cardledger.monthly.payables import PAYABLES_HEADINGS, PAYMENT_HEADINGS
from cardledger.monthly.programs import PROGRAM_HEADINGS
from cardledger.monthly.statements import STATEMENT_HEADINGS
from cardledger.operators.ordering import with_row_numbers
from cardledger.operators.totals import TOTAL_LABEL
from cardledger.sinks.scratch import materialize
from cardledger.sources.csv_files import read_sheet

# Report output names. All except the payables are subfolders of the report folder.
CARD_SHEETS = "Card_Detail"
PROGRAM_SHEET = "All_Client_IDs"
STATEMENT_SHEET = "Client_Breakage"
PAYMENTS_SHEET = "Payments"
PAYABLES = "Payables"
CONTENTS = "Contents"

CONTENTS_HEADINGS = {
    "output_no": "No",
    "output_name": "Output",
    "row_count": "Rows",
    "amount": "Amount",
}


def summarize_outputs(
    spark: SparkSession,
    report_folder: str,
    payables_path: str,
    card_headings: Mapping[str, str],
) -> DataFrame:
    """Return one row per output, in report order, with its row count and the control total of its detail rows.

    Card sheets come first, sorted by name. Their total is 0 if they were written without the breakage column.
    """
    cards = read_sheet(
        spark,
        f"{report_folder}/{CARD_SHEETS}",
        {**card_headings, "output_name": "sheet_name"},
    )
    programs = read_sheet(spark, f"{report_folder}/{PROGRAM_SHEET}", PROGRAM_HEADINGS)
    statements = read_sheet(
        spark, f"{report_folder}/{STATEMENT_SHEET}", STATEMENT_HEADINGS
    )
    payments = read_sheet(spark, f"{report_folder}/{PAYMENTS_SHEET}", PAYMENT_HEADINGS)
    payables = read_sheet(spark, payables_path, PAYABLES_HEADINGS)

    card_amount = F.col("breakage") if "breakage" in card_headings else F.lit(None)
    program_amount = _detail_amount("net_breakage", "client_id", ["subprogram_id"])
    statement_amount = _detail_amount(
        "total_breakage",
        "company_id",
        ["company_name", "report_name", "client_ids", "avg_load", "share_label"],
    )
    outputs = [
        cards.groupBy("output_name").agg(*_control_aggregates(card_amount)),
        programs.agg(
            F.lit(PROGRAM_SHEET).alias("output_name"),
            *_control_aggregates(program_amount),
        ),
        statements.agg(
            F.lit(STATEMENT_SHEET).alias("output_name"),
            *_control_aggregates(statement_amount),
        ),
        payments.agg(
            F.lit(PAYMENTS_SHEET).alias("output_name"),
            *_control_aggregates(F.col("breakage_owed")),
        ),
        payables.agg(
            F.lit(PAYABLES).alias("output_name"),
            *_control_aggregates(F.col("purchases")),
        ),
    ]
    indexed_outputs = (
        output.withColumn("place", F.lit(index)) for index, output in enumerate(outputs)
    )
    summary = materialize(reduce(DataFrame.unionByName, indexed_outputs), "contents")
    numbered = with_row_numbers(summary, "output_no", ["place", "output_name"])
    return numbered.withColumn("output_no", F.col("output_no").cast("int")).select(
        *CONTENTS_HEADINGS
    )


def _control_aggregates(amount: Column) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        money_sum(amount.cast(MONEY)).alias("amount"),
    ]


def _detail_amount(
    amount_col: str, label_col: str, detail_only_cols: Sequence[str]
) -> Column:
    """Return the amount, or null on total rows.

    A real ID could equal the total label, so a total row must also have all `detail_only_cols` null.
    """
    is_total = (
        F.col(label_col).eqNullSafe(TOTAL_LABEL)
        & F.coalesce(*detail_only_cols).isNull()
    )
    return F.when(~is_total, F.col(amount_col))
