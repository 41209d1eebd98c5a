"""Test the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from logweir.models import vendors
from logweir.operators.classify import SubstringMatcher, Rule, RuleSet, with_service
from logweir.queries import analytics, audits, lines
from logweir.session import setting, get_shared_folder
from tests.support import physical_plan, rows


@pytest.fixture
def plan_of(spark, typical_dir):
    """Return a helper that runs a query and returns its final physical plan.

    Automatic broadcast joins are disabled to simulate large tables.
    """

    def get_final_plan(query):
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
            result_df = query(spark, typical_dir)
            result_df.collect()
            return physical_plan(result_df).partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "query",
    [analytics.cdn_switches, analytics.retry_outcomes, analytics.request_bursts],
)
def test_request_windows_are_partitioned_by_block(plan_of, query):
    windows = re.findall(r"windowspecdefinition\(([^()]*)", plan_of(query))
    assert windows and all("block#" in window for window in windows)


@pytest.mark.parametrize(
    "query", [audits.expand_input_lists, lines.parse_by_header_lines]
)
def test_joins_avoid_broadcast_cartesian_product_and_single_partition(plan_of, query):
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan_of(query))


def test_exact_percentiles_scan_log_lines_once(plan_of):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[uri#\d+,line#", plan_of(audits.delivery_lag)
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [analytics.approx_latency_quantiles, analytics.approx_heavy_paths]
)
def test_approximate_queries_do_not_coalesce_input_partitions(plan_of, query):
    assert not re.search(r"Coalesce \d", plan_of(query))


def test_value_profiling_shuffles_by_pattern_not_raw_value(
    spark, typical_dir, monkeypatch
):
    plans = []
    original_checkpointed = vendors.checkpointed

    def record_plan_and_checkpoint(df):
        plans.append(physical_plan(df))
        return original_checkpointed(df)

    monkeypatch.setattr(vendors, "checkpointed", record_plan_and_checkpoint)
    plans.append(physical_plan(audits.infer_new_vendor_fields(spark, typical_dir)))
    shuffle_keys = " ".join(re.findall(r"hashpartitioning\(.*", "\n".join(plans)))
    assert "pattern#" in shuffle_keys and not re.search(
        r"\b(value|text)#", shuffle_keys
    )


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(analytics.top_content_per_service)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(analytics.cache_hop_latency)
    assert "PushedFilters: [IsNotNull(breadcrumbs)]" in plan
    assert "ReadSchema: struct<date_start:date,breadcrumbs:string>" in plan
    assert "StringContains(uri,newvendor-)" in plan_of(lines.canonical_custom_mapper)


def test_rules_with_thousands_of_substring_matchers_compile(spark):
    matchers = (SubstringMatcher(f"m{i // 10}", "host", f"<{i}>") for i in range(3000))
    rules = RuleSet(
        tuple(matchers), tuple(Rule(i, f"m{i}", None, f"s{i}") for i in range(300))
    )
    requests_df = spark.createDataFrame([("<2999>", ""), ("", "<1>")], ["host", "path"])
    assert rows(with_service(requests_df, rules), "service") == [
        ("nomatch",),
        ("s299",),
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
