import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardledger.operators.joins import (
    skew_many_to_many_join,
    skew_lookup_join,
    not_in,
    update_from,
)
from cardledger.session import session_settings
from tests.support import bag, make_dataframe, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where about a third of the join keys are 0 and a third are null."""
    keys = random.Random(1).choices([0] * 30 + [None] * 30 + list(range(1, 31)), k=900)
    return make_dataframe(spark, "id bigint, key bigint", enumerate(keys))


@pytest.fixture
def names(spark):
    return make_dataframe(
        spark,
        "key bigint, name string",
        [(0, "again"), (None, "none"), *((k, f"n{k}") for k in range(20))],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("row_id", ["id", None])
def test_salted_lookup_join_matches_unsalted_join(
    as_if_large, skewed, names, how, row_id
):
    salted_df = skew_lookup_join(skewed, names, ["key"], how, row_id)
    assert "_salt" in get_physical_plan(salted_df)
    assert bag(salted_df) == bag(skewed.join(names, "key", how))


def test_salting_distributes_hot_and_null_keys_across_partitions(
    spark, as_if_large, skewed, names
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_lookup_join(
            skewed, names.dropDuplicates(["key"]), ["key"], row_id="id"
        )
        partition_sizes = bag(joined_df.select(F.spark_partition_id()))
    assert max(partition_sizes.values()) < 900 / 4


@pytest.mark.parametrize("ids", [("id", "partner"), (None, None)])
def test_salted_join_with_skew_on_both_sides_matches_unsalted_join(
    spark, as_if_large, skewed, ids
):
    right_df = make_dataframe(
        spark,
        "partner int, key bigint",
        enumerate([0] * 20 + [1] * 20 + [None] * 5 + [2, 3, 99]),
    )
    joined_df = skew_many_to_many_join(skewed, right_df, ["key"], *ids)
    assert "_partner_salt" in get_physical_plan(joined_df)
    assert bag(joined_df) == bag(skewed.join(right_df, "key"))


@pytest.mark.parametrize("broadcast", [True, False])
def test_duplicate_hot_rows_from_single_file_inputs_are_distributed_across_partitions(
    spark, request, tmp_path, broadcast
):
    if not broadcast:
        request.getfixturevalue("as_if_large")
    for name, row_count in (("facts", 600), ("dimension", 150)):
        spark.range(row_count, numPartitions=1).select(
            F.lit(0).alias("key")
        ).write.parquet(str(tmp_path / name))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = skew_many_to_many_join(
            *(
                spark.read.parquet(str(tmp_path / name))
                for name in ("facts", "dimension")
            ),
            ["key"],
        )
        partition_sizes = bag(joined_df.select(F.spark_partition_id()))
    assert (
        joined_df.columns == ["key"]
        and partition_sizes.total() == 600 * 150
        and max(partition_sizes.values()) < partition_sizes.total() / 4
    )


def test_small_table_is_broadcast_without_salting(skewed, names):
    plan = get_physical_plan(skew_lookup_join(skewed, names, ["key"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_rejects_join_types_that_would_duplicate_replicated_rows(skewed, names):
    with pytest.raises(ValueError, match="full"):
        skew_lookup_join(skewed, names, ["key"], "full")


def test_update_overwrites_with_null_and_preserves_unmatched_and_duplicate_rows(spark):
    target_df = make_dataframe(
        spark,
        "name string, key int",
        [("a", 1), ("a", 1), ("b", 2), ("c", 3), ("d", None)],
    )
    source_df = make_dataframe(
        spark, "key int, name string", [(1, "new"), (2, None), (None, "never")]
    )
    assert bag(update_from(target_df, source_df, ["key"])) == {
        ("new", 1): 2,
        (None, 2): 1,
        ("c", 3): 1,
        ("d", None): 1,
    }


@pytest.mark.parametrize(
    ("others", "kept"),
    [(["a", "a"], ["b", "b"]), (["a", None], []), ([], ["a", "b", "b"])],
)
def test_not_in_treats_null_as_unknown(spark, others, kept):
    keys_df = make_dataframe(spark, "key string", zip(["a", "b", "b", None]))
    assert bag(
        not_in(keys_df, make_dataframe(spark, "key string", zip(others)), "key")
    ) == Counter(zip(kept))
