"""Entity resolution for grouping cards by cardholder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.components import group_linked_items
from cardledger.plans.cards import PLACEHOLDER_CLIENT_KEY


def assign_holder_groups(cards: DataFrame) -> DataFrame:
    """Assign each card its cardholder's `group_id` (the minimum `row_id`) and card count, `group_cards`.

    Groups are connected components: cards are linked, directly or transitively, by a shared `client_key`
    (global across clients) or a shared `client_unique_id` within one client. Empty IDs are ignored.
    """
    client_key = F.col("client_key")
    unique_id = F.col("client_unique_id")
    # Prefix each ID with its namespace, which is empty for global IDs.
    holder_ids = F.array(
        F.when(
            ~client_key.isin("", PLACEHOLDER_CLIENT_KEY),
            F.concat(F.lit(":"), client_key),
        ),
        F.when(
            unique_id != "",
            F.concat(F.col("client_id").cast("string"), F.lit(":"), unique_id),
        ),
    )
    groups = group_linked_items(
        cards.select("row_id", holder_ids.alias("holder_ids")), "row_id", "holder_ids"
    )
    return groups.select("row_id", "group_id", F.col("group_size").alias("group_cards"))
