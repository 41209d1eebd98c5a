"""Group sets that share at least three items, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.operators.components import connected_components
from logweir.operators.frames import extend, join_summary, summarise
from logweir.operators.joins import join_groups, join_salted
from logweir.operators.ordered import top_n_per_group
from logweir.session import checkpointed

MIN_SHARED_ITEMS = 3

# Enumerate triples for sets with at most this many unresolved items (up to 560 triples per set).
SMALL_SET_ITEMS = 16


def find_overlap_groups(
    memberships: DataFrame, small_set_items: int = SMALL_SET_ITEMS
) -> DataFrame:
    """Return the ``node`` and ``root`` of sets connected by shared items, directly or transitively.

    ``memberships`` has distinct rows of ``holder`` (the set ID) and ``item``. The result is exact:

    1. Prune items that occur in only one group, then sets with fewer than three remaining items,
       since they cannot gain an edge.
    2. Take the lowest remaining set ID as each item's candidate. Connect a set to any candidate of
       at least three of its items, and to the lowest set with the same first three items. This is
       linear work and merges any number of duplicates and redeliveries. Repeat steps 1 and 2.
    3. Resolve the remainder, usually a few lines shared by unrelated sets, with the size-aware
       algorithm of Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees"
       (SIGMOD 2018).
    """
    groups = memberships.selectExpr("holder AS node", "holder AS root").limit(0)
    undecided = _filter_unresolved(extend(memberships, root="holder"))
    while not undecided.isEmpty():
        edges = checkpointed(_propose_links(undecided))
        if edges.isEmpty():
            return connected_components(
                groups.union(_all_links(undecided, small_set_items))
            )
        groups = checkpointed(connected_components(groups.union(edges)))
        root_mapping = groups.toDF("root", "new_root")
        joined = join_salted(undecided, root_mapping, "root", "xxhash64(item)", "left")
        undecided = _filter_unresolved(
            joined.selectExpr("holder", "item", "coalesce(new_root, root) root")
        )
    return groups


def _filter_unresolved(memberships: DataFrame) -> DataFrame:
    """Keep memberships that may still connect two groups, with their per-set count in ``items``."""
    item_stats = summarise(
        memberships, ["item"], reaches="min(root) <> max(root)", holders="count(*)"
    )
    cross_group = join_groups(
        memberships, checkpointed(item_stats.filter("reaches")), "item", "holders"
    )
    cross_group = checkpointed(cross_group.select(*memberships.columns))
    set_sizes = summarise(cross_group, ["holder"], items="count(*)").filter(
        f"items >= {MIN_SHARED_ITEMS}"
    )
    return checkpointed(
        join_groups(cross_group, checkpointed(set_sizes), "holder", "items")
    )


def _propose_links(undecided: DataFrame) -> DataFrame:
    """Return edges between the roots of different groups, at most one per membership row."""

    def with_candidate(df: DataFrame, key: str) -> DataFrame:
        candidates = summarise(
            df, [key], nominee="min(struct(holder, root))", holders="count(*)"
        )
        return join_groups(df, checkpointed(candidates), key, "holders")

    by_item = with_candidate(undecided, "item")
    item_matches = (
        by_item.groupBy("holder", "root", "nominee")
        .count()
        .filter(f"count >= {MIN_SHARED_ITEMS}")
    )
    prefix_items = top_n_per_group(undecided, ["holder"], "item", MIN_SHARED_ITEMS)
    prefixes = summarise(
        prefix_items, ["holder", "root"], start="sort_array(collect_list(item))"
    )
    prefix_matches = with_candidate(checkpointed(prefixes), "start")
    edges = item_matches.select("root", "nominee").union(
        prefix_matches.select("root", "nominee")
    )
    return edges.selectExpr("root", "nominee.root AS other").filter("root <> other")


def _all_links(undecided: DataFrame, small_set_items: int) -> DataFrame:
    edges = _links_by_triples(undecided.filter(f"items <= {small_set_items}"))
    large = undecided.filter(f"items > {small_set_items}")
    return (
        edges if large.isEmpty() else edges.union(_links_by_counting(large, undecided))
    )


def _frequent_pairs(pairs: DataFrame) -> DataFrame:
    pair_counts = pairs.filter("holder <> other").groupBy("holder", "other").count()
    return pair_counts.filter(f"count >= {MIN_SHARED_ITEMS}").drop("count")


def _links_by_triples(small: DataFrame) -> DataFrame:
    """Connect all sets that share a triple of items to the one with the lowest ID."""
    sets = summarise(small, ["holder"], rest="sort_array(collect_list(item))")
    triples = sets.selectExpr("holder", "rest", "slice(rest, 1, 0) AS chosen")
    for _ in range(MIN_SHARED_ITEMS):
        triples = triples.selectExpr(
            "*", "posexplode(rest) AS (index, item)"
        ).selectExpr(
            "holder",
            "slice(rest, index + 2, size(rest)) AS rest",
            "array_append(chosen, item) AS chosen",
        )
    min_set_ids = summarise(triples, ["chosen"], other="min(holder)")
    return join_summary(triples, min_set_ids, ["chosen"]).select("holder", "other")


def _links_by_counting(large: DataFrame, memberships: DataFrame) -> DataFrame:
    """Find edges by counting the items each large set shares with sets in other groups.

    Any three shared items include one outside the set's two most frequent. Candidate pairs are
    therefore generated from its other items only, so an item common to all sets causes no fan-out.
    """
    other_sets = memberships.selectExpr("item", "root AS other_root", "holder AS other")
    with_frequency = join_summary(
        large, summarise(memberships, ["item"], holders="count(*)"), ["item"]
    )
    most_frequent = top_n_per_group(
        with_frequency, ["holder"], "holders DESC, item", MIN_SHARED_ITEMS - 1
    )
    most_frequent = most_frequent.select("holder", "item")
    cross_group = (
        large.join(most_frequent, ["holder", "item"], "left_anti")
        .join(other_sets.select("item", "other_root").distinct(), "item")
        .filter("root <> other_root")
    )
    rare_item_pairs = cross_group.join(other_sets, ["item", "other_root"]).select(
        "holder", "other"
    )
    common_item_pairs = (
        rare_item_pairs.distinct()
        .join(most_frequent, "holder")
        .join(other_sets, ["other", "item"], "left_semi")
    )
    return _frequent_pairs(
        rare_item_pairs.union(common_item_pairs.select("holder", "other"))
    )
