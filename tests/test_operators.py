"""Test the skew-resistant operators against brute-force reference implementations."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import combinations, product
from random import Random

import pytest

from logweir.operators import overlap
from logweir.operators.components import connected_components
from logweir.operators.frames import collect_at_most
from logweir.operators.joins import (
    broadcast_if_small,
    join_groups,
    join_objects,
    join_salted,
)
from logweir.operators.ordered import (
    with_preceding_count,
    with_preceding_max,
    with_running_totals,
)
from logweir.operators.overlap import find_overlap_groups
from logweir.operators.quantiles import exact_percentiles
from logweir.session import setting
from logweir.sources import input_lists
from logweir.sources.input_lists import find_glob_candidates, match_globs
from tests.samples import create_df
from tests.support import physical_plan, rows


def expected_connected_components(edges):
    components = defaultdict(set)
    for edge in edges:
        merged = set(edge).union(*(components[node] for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (1000, 1000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    assert rows(
        connected_components(spark.createDataFrame(edges))
    ) == expected_connected_components(edges)


@pytest.mark.parametrize("small_set_items", [0, 7, 16])
def test_overlap_groups_are_exact_for_any_small_set_threshold(spark, small_set_items):
    rng = Random(5)
    common = {-1}
    sets = [
        common | set(rng.sample(range(220), rng.randrange(1, 10))) for _ in range(90)
    ]
    pairs = combinations(range(len(sets)), 2)
    expected = expected_connected_components(
        (a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 3
    )
    memberships = [
        (set_id, item) for set_id, items in enumerate(sets) for item in items
    ]
    groups_df = find_overlap_groups(
        spark.createDataFrame(memberships, ["holder", "item"]), small_set_items
    )
    assert len({root for _, root in expected}) > 2
    assert rows(groups_df) == expected


def test_overlap_skips_pairwise_comparison_when_shared_items_also_occur_as_singletons(
    spark, monkeypatch
):
    monkeypatch.setattr(overlap, "_all_links", None)
    singletons_df = spark.range(20).selectExpr("id AS holder", "id AS item")
    overlapping_df = spark.range(20, 5020).selectExpr("id", "explode(sequence(0L, 19))")
    assert rows(find_overlap_groups(singletons_df.union(overlapping_df))) == [
        (i, 20) for i in range(20, 5020)
    ]


def test_exact_percentiles_use_nearest_rank(spark):
    rng = Random(6)
    groups = {
        "one": [5.0],
        "ties": [0.0] * 60 + [1.0] * 40,
        "narrow": [1e12 + rng.randrange(999) for _ in range(333)],
        None: [rng.uniform(-1, 1) * 10 ** rng.randrange(9) for _ in range(2001)],
    }
    values = [(key, value) for key, members in groups.items() for value in members]
    percentiles = {"p1": 1, "p60": 60, "p61": 61, "p100": 100}
    result_df = exact_percentiles(
        spark.createDataFrame(values, ["key", "value"]), ["key"], percentiles
    )
    assert {row.key: list(row[2:]) for row in result_df.collect()} == {
        key: [
            sorted(members)[math.ceil(len(members) * p / 100) - 1]
            for p in percentiles.values()
        ]
        for key, members in groups.items()
    }


def test_running_aggregates_carry_across_empty_blocks(spark):
    values = {1: None, 2: 7, 3: 5, 50: None, 51: 9, 90: None}
    df = spark.createDataFrame(
        [("k", *item) for item in values.items()], ["key", "no", "value"]
    )
    with_max_df = with_preceding_max(df, "highest", "value", ["key"], "no", "no div 10")
    with_count_df = with_preceding_count(
        with_max_df, "earlier", ["key"], "no", "no div 10"
    )
    assert rows(with_count_df, "earlier", "highest") == [
        *enumerate([None, None, 7, 7, 7, 9])
    ]


@pytest.mark.parametrize("globs_per_key", [0, 16, 999])
def test_glob_matching_equals_brute_force_regex_matching(
    spark, monkeypatch, globs_per_key
):
    monkeypatch.setattr(input_lists, "MAX_GLOBS_PER_KEY", globs_per_key)
    rng = Random(7)
    uris = {"".join(rng.choices("ab/%_![😀", k=size % 7)) for size in range(900)}
    globs = {"".join(rng.choices("ab/%_![**?", k=size % 6)) for size in range(400)}

    def glob_to_regex(glob):
        return "".join(
            {"*": "[^/]*", "?": "[^/]"}.get(char, re.escape(char)) for char in glob
        )

    matches_df = match_globs(
        spark.createDataFrame([(glob,) for glob in globs], ["entry"]),
        spark.createDataFrame([(uri,) for uri in uris], ["uri"]),
    )
    assert rows(matches_df) == sorted(
        (glob, uri)
        for glob, uri in product(globs, uris)
        if re.fullmatch(glob_to_regex(glob), uri)
    )


def test_globs_differing_only_by_infix_produce_no_extra_candidates(spark):
    globs_df = spark.range(5000).selectExpr(
        "format_string('in/*cdn*-%d-*.gz', id) AS entry"
    )
    objects_df = spark.range(5000).selectExpr(
        "format_string('in/a.cdn.x-%d-y.gz', id) AS uri"
    )
    assert find_glob_candidates(globs_df, objects_df).count() == 5000
    assert rows(match_globs(globs_df, objects_df)) == sorted(
        (f"in/*cdn*-{i}-*.gz", f"in/a.cdn.x-{i}-y.gz") for i in range(5000)
    )


def test_running_totals_span_range_partitions_with_skewed_sort_key(spark):
    df = spark.range(5000, numPartitions=4).selectExpr("id DIV 4000 AS first", "id")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        totals_df = with_running_totals(df, ["first", "id"], ahead="1", total="id")
    assert rows(totals_df.drop("first")) == [
        (n, n, n * (n - 1) // 2) for n in range(5000)
    ]


def test_joins_spread_hot_key_across_partitions(spark):
    skewed_df = spark.range(3000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    expected = [(id, 1 if id % 3 else 1000) for id in range(3000)]
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", False),
    ):
        for joined_df in (
            join_groups(skewed_df, counts_df, "key", "count", hot_groups=10),
            join_salted(skewed_df, counts_df, "key", "id", limit=0),
        ):
            actual = rows(joined_df, "id", "count", "spark_partition_id()")
            assert [row[:2] for row in actual] == expected
            assert (
                len({partition_id for _, count, partition_id in actual if count > 1})
                >= 6
            )


@pytest.mark.parametrize("limit, is_broadcast", [(1000, True), (0, False)])
def test_objects_are_broadcast_only_within_limit(spark, limit, is_broadcast):
    lines_df = create_df(
        spark, "log_lines", [("a", 1), ("a", 10**6), ("a", None), ("b", 1)]
    )
    objects_df = spark.createDataFrame([("a", "x"), ("c", "y")], ["uri", "note"])
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        for joined_df in (
            join_objects(lines_df, objects_df, "left", limit),
            lines_df.join(broadcast_if_small(objects_df, limit), "uri", "left"),
        ):
            assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
            assert rows(joined_df, "uri", "note") == [("a", "x")] * 3 + [("b", None)]


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 2 rules"):
        collect_at_most(spark.range(3), 2, "rules")
