"""Reports for maintaining the service classification rules.

``requests`` are parsed lines with ``host`` and ``path``; ``classified`` also has ``service``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from logweir.functions.syntax import typed_array, case_when, is_in, literal
from logweir.operators.classify import (
    IS_NOMATCH,
    NOMATCH,
    RuleSet,
    make_marker_predicate,
    with_service,
)
from logweir.operators.frames import create_literal_df, extend, pin, summarise
from logweir.operators.joins import broadcast_if_small
from logweir.operators.ordered import top_n_per_group
from logweir.session import checkpointed


def compute_hits_and_shadowing(
    requests: DataFrame, rule_sets: Mapping[str, RuleSet]
) -> DataFrame:
    """Count each rule's matches and first matches, and find the earlier rule shadowing it most."""
    flag_cols = {
        (name, marker): f"_marker_{set_index}_{marker_index}"
        for set_index, (name, rules) in enumerate(rule_sets.items())
        for marker_index, marker in enumerate(rules.markers)
    }

    def matching_rules_expr(name: str) -> str:
        def has_marker(marker: str) -> str:
            return flag_cols.get((name, marker), "false")

        return _matching_ids_expr(
            {rule.number: rule.matches(has_marker) for rule in rule_sets[name].rules}
        )

    predicates = {
        flag: rule_sets[name].holds(marker)
        for (name, marker), flag in flag_cols.items()
    }
    matches_per_set = typed_array(map(matching_rules_expr, rule_sets), "array<bigint>")
    rule_matches = (
        _count_outcomes(requests, predicates)
        .selectExpr("lines", f"explode({matches_per_set}) AS matching")
        .selectExpr(
            "lines", "array_min(matching) AS winner", "explode(matching) AS rule_no"
        )
    )
    top_shadowing_rule = (
        "min(if(winner <> rule_no, struct(-lines, winner, lines), NULL))"
    )
    rule_stats = summarise(
        summarise(rule_matches, ["rule_no", "winner"], lines="sum(lines)"),
        ["rule_no"],
        matched_lines="sum(lines)",
        won_lines="sum(if(winner = rule_no, lines, 0))",
        shadow_rule_no=f"{top_shadowing_rule}.winner",
        shadow_lines=f"{top_shadowing_rule}.lines",
    )
    all_rules = create_literal_df(
        requests.sparkSession,
        [
            (rule.number, name, rule.service)
            for name in rule_sets
            for rule in rule_sets[name].rules
        ],
        "rule_no bigint, rule_set string, service string",
    )
    count_cols = ["matched_lines", "won_lines", "shadow_lines"]
    return all_rules.join(rule_stats, "rule_no", "left").fillna(0, count_cols)


def compute_removal_impact(requests: DataFrame, rules: RuleSet) -> DataFrame:
    """Count the lines that match each keyword and those that its removal would reclassify."""
    keywords = dict(enumerate(sorted(set(rules.needles))))
    marker_lookup = typed_array(
        (literal(keyword.marker) for keyword in keywords.values()), "string"
    )
    outcomes = _count_outcomes(
        requests, {f"_has_{i}": keyword.found for i, keyword in keywords.items()}
    )
    hits = extend(
        outcomes, found=_matching_ids_expr({i: f"_has_{i}" for i in keywords})
    )
    markers = extend(
        hits.selectExpr("*", "explode(found) AS needle_no"),
        markers=f"transform(found, no -> {marker_lookup}[no])",
        markers_left=f"transform(array_remove(found, needle_no), no -> {marker_lookup}[no])",
    )
    services = extend(
        markers,
        before=rules.service(make_marker_predicate("markers")),
        after=rules.service(make_marker_predicate("markers_left")),
    )
    impact = summarise(
        services,
        ["needle_no"],
        hit_lines="sum(lines)",
        changed_lines="sum(if(after <> before, lines, 0))",
        lost_lines=f"sum(if(after <> before AND after = {literal(NOMATCH)}, lines, 0))",
    )
    all_keywords = create_literal_df(
        requests.sparkSession,
        [
            (i, keyword.marker, keyword.side, keyword.text)
            for i, keyword in keywords.items()
        ],
        "needle_no bigint, marker string, side string, needle string",
    )
    return all_keywords.join(impact, "needle_no", "left").drop("needle_no").fillna(0)


def compute_change_impact(
    requests: DataFrame, current: RuleSet, draft: RuleSet, routes: Mapping[str, str]
) -> DataFrame:
    """Count lines by current and draft service, and report whether they gain or lose a route."""
    transitions = summarise(
        with_service(
            with_service(requests, current, "current_service"), draft, "draft_service"
        ),
        ["layout", "current_service", "draft_service"],
        line_count="count(*)",
        hosts="count(DISTINCT host)",
        example_path="min(path)",
    )
    was_routed = is_in("current_service", routes)
    is_routed = is_in("draft_service", routes)
    effect_cases = [
        ("current_service = draft_service", "'same'"),
        (f"{was_routed} AND {is_routed}", "'moved'"),
        (is_routed, "'gained'"),
        (was_routed, "'lost'"),
    ]
    return extend(transitions, effect=case_when(effect_cases, "'relabelled'"))


def get_top_unclassified_hosts(classified: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each layout's top hosts by unclassified lines, with their share of those lines."""
    host_counts = checkpointed(
        summarise(
            classified.filter(IS_NOMATCH),
            ["layout", "host"],
            line_count="count(*)",
            objects="count(DISTINCT uri)",
            example_path="min(path)",
        )
    )
    top_hosts = top_n_per_group(host_counts, ["layout"], "line_count DESC, host", top_n)
    totals = summarise(host_counts, ["layout"], total="sum(line_count)")
    return extend(top_hosts.join(totals, "layout"), share="line_count / total").select(
        "layout", "place", "host", "line_count", "objects", "example_path", "share"
    )


def sample_per_service(
    classified: DataFrame, lines: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a random sample of the raw ``lines``, stratified by layout and service.

    Lines are ranked by a hash of the seed, URI and line number, so the sample does not depend on
    input order or partitioning. Raw text is fetched only for the sampled lines.
    """
    strata = ["layout", "service"]
    line_keys = checkpointed(classified.select(*strata, "uri", "line_no"))
    sampled = top_n_per_group(
        line_keys, strata, f"xxhash64({seed}, uri, line_no), uri, line_no", sample_size
    )
    sampled_with_counts = sampled.join(
        summarise(line_keys, strata, stratum_lines="count(*)"), strata
    )
    return lines.join(
        broadcast_if_small(sampled_with_counts), ["uri", "line_no"]
    ).selectExpr(*strata, "place AS draw_no", "stratum_lines", "uri", "line_no", "line")


def propose_keywords(
    classified: DataFrame, max_keywords: int = 10, min_length: int = 4
) -> DataFrame:
    """Propose host keywords that match only unclassified lines, using greedy set cover."""
    hosts = summarise(
        classified,
        ["host"],
        lines=f"count_if({IS_NOMATCH})",
        is_known=f"bool_or(NOT {IS_NOMATCH})",
    )
    words_expr = (
        f"array_distinct(regexp_extract_all(host, '[a-z0-9]{{{min_length},}}', 0))"
    )
    hosts = checkpointed(extend(hosts, words=words_expr))
    unclassified_lines = summarise(hosts, [], total="sum(lines)").first().total

    keywords: list[str] = []
    proposals, covered_lines = [], 0
    while len(keywords) < max_keywords:
        is_covered = (
            f"arrays_overlap(words, {typed_array(map(literal, keywords), 'string')})"
        )
        gains = summarise(
            hosts.selectExpr("*", "explode(words) AS word"),
            ["word"],
            lines=f"sum(if({is_covered}, 0, lines))",
            is_known="bool_or(is_known)",
        )
        candidates = gains.filter("lines > 0 AND NOT is_known")
        best = candidates.orderBy(["lines", "word"], ascending=[False, True]).first()
        if best is None:
            break
        keywords.append(best.word)
        covered_lines += best.lines
        proposals.append(
            (len(keywords), best.word, best.lines, covered_lines / unclassified_lines)
        )
    schema = "round_no int, needle string, new_lines bigint, covered_share double"
    return create_literal_df(classified.sparkSession, proposals, schema)


def _count_outcomes(requests: DataFrame, predicates: Mapping[str, str]) -> DataFrame:
    """Count ``lines`` per combination of predicate results. Few occur, so later steps are cheap."""
    outcomes = pin(requests, outcome=typed_array(predicates.values(), "boolean"))
    result_exprs = (
        f"outcome[{index}] AS {name}" for index, name in enumerate(predicates)
    )
    return summarise(outcomes, ["outcome"], lines="count(*)").selectExpr(
        "lines", *result_exprs
    )


def _matching_ids_expr(conditions: Mapping[int, str]) -> str:
    id_exprs = (
        f"if({condition}, {match_id}, NULL)"
        for match_id, condition in conditions.items()
    )
    return f"array_compact({typed_array(id_exprs, 'bigint')})"
