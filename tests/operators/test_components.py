import random
from collections import Counter

from cardledger.operators import components
from cardledger.operators.components import group_linked_items
from tests.support import bag, make_dataframe

SCHEMA = "item bigint, links array<string>"


def reference_components(items):
    groups = []
    for item, links in items:
        members, group_links = {item}, set(links or []) - {None}
        for group in [group for group in groups if group[1] & group_links]:
            groups.remove(group)
            members, group_links = members | group[0], group_links | group[1]
        groups.append((members, group_links))
    return Counter(
        (item, min(members), len(members)) for members, _ in groups for item in members
    )


def test_components_of_random_graph_with_hub_match_reference(spark, as_if_large):
    rng = random.Random(5)
    items = [
        (
            item,
            [
                rng.choice(["hub", None, f"k{rng.randrange(150)}"]),
                f"u{rng.randrange(400)}",
            ],
        )
        for item in rng.sample(range(10**12), 400)
    ]
    items += [(1, None), (2, []), (3, [None, None])]
    grouped_df = group_linked_items(
        make_dataframe(spark, SCHEMA, items), "item", "links"
    )
    assert bag(grouped_df, "item group_id group_size") == reference_components(items)


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    materialized_names = []
    materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df, name: materialized_names.append(name) or materialize(df, name),
    )
    chain_df = make_dataframe(
        spark, SCHEMA, [(item, [f"l{item}", f"l{item + 1}"]) for item in range(1, 2001)]
    )
    assert bag(
        group_linked_items(chain_df, "item", "links"), "group_id group_size"
    ) == {(1, 2000): 2000}
    assert materialized_names.count("merges") <= 25


def test_shared_link_count_excludes_links_unique_to_one_item(spark):
    items_df = make_dataframe(
        spark, SCHEMA, [(1, ["a", "b", "c"]), (2, ["a", "b"]), (3, ["d"])]
    )
    assert bag(group_linked_items(items_df, "item", "links")) == Counter(
        [(1, 1, 2, 2), (2, 1, 2, 2), (3, 3, 1, 0)]
    )
