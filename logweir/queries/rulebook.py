"""Queries for maintaining the service classification rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.functions.text import is_data_line
from logweir.models import paths, services
from logweir.operators.classify import with_host_and_path, with_service
from logweir.operators.frames import summarise
from logweir.operators.parse import parse_lines
from logweir.reports import rules
from logweir.sources.data_folder import DataFolder


def rule_hits_and_shadowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each rule matches and is applied, and which earlier rule shadows it."""
    data = DataFolder(spark, data_dir)
    return rules.compute_hits_and_shadowing(_parse_all_requests(data), data.rule_sets)


def needle_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each rule keyword as loose, redundant or essential by the impact of removing it."""
    data = DataFolder(spark, data_dir)
    return rules.compute_removal_impact(_parse_all_requests(data), data.rules())


def draft_rules_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the draft rules: which lines change service, and which gain or lose a route."""
    data = DataFolder(spark, data_dir)
    return rules.compute_change_impact(
        _parse_all_requests(data), data.rules(), data.rules("draft"), data.routes
    )


def top_unclassified_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hosts with the most unclassified lines to identify gaps in rule coverage."""
    data = DataFolder(spark, data_dir)
    return rules.get_top_unclassified_hosts(
        with_service(_parse_data_requests(data), data.rules())
    )


def sample_lines_per_service(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample an equal number of raw lines per layout and service for manual rule review."""
    data = DataFolder(spark, data_dir)
    classified = with_service(_parse_data_requests(data), data.rules())
    return rules.sample_per_service(classified, data.lines, seed=seed)


def propose_needles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a few host keywords that match most unclassified lines and no classified lines."""
    data = DataFolder(spark, data_dir)
    return rules.propose_keywords(
        with_service(_parse_data_requests(data), data.rules())
    )


def discover_path_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer URL path templates per host, with placeholders for variable segments."""
    return paths.infer_path_templates(_parse_data_requests(DataFolder(spark, data_dir)))


def learn_service_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the service predicted from history with the rule-based one for each host and path."""
    data = DataFolder(spark, data_dir)
    path_counts = summarise(
        _parse_data_requests(data), ["host", "path"], line_count="count(*)"
    )
    return services.suggest_services(
        data.requests, with_service(path_counts, data.rules())
    )


def _parse_all_requests(data: DataFolder) -> DataFrame:
    return with_host_and_path(parse_lines(data.lines, data.formats), data.formats)


def _parse_data_requests(data: DataFolder) -> DataFrame:
    return _parse_all_requests(data).filter(is_data_line())
