"""Infer URL templates per host, so that rules can target patterns instead of individual paths."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.syntax import literal
from logweir.operators.frames import extend, join_summary, summarise
from logweir.session import checkpointed

# A path segment is variable if it has at least this many distinct values. Frequent values are
# still kept as literals, so that truncated lines do not turn a fixed segment into a wildcard.
MIN_FORMS = 5
MIN_FIXED_PERCENT = 5

_ID_PATTERN = r"(?i)(?<![0-9a-z])(?=[a-f-]*[0-9])(?=[0-9-]*[a-f])[0-9a-f][0-9a-f-]{11,}(?![0-9a-z])"
# Skip digits that are part of a percent escape or of a file extension such as .m3u8.
_NUMBER_PATTERN = r"(?=[0-9])(?<![0-9%]|%[a-f]|\.[a-z]{1,4}|\.[a-z][0-9][a-z])[0-9]+"


def infer_path_templates(requests: DataFrame) -> DataFrame:
    """Infer ``path`` templates per ``host``, each with a line count and an example path.

    After the root segment, which usually names a product, numbers become ``{n}`` and long
    hexadecimal ids ``{id}``. Rare values of a segment that still has high cardinality, such as a
    title, become ``{*}``. Root segments are evaluated per host, and deeper segments per root
    segment across all hosts.
    """
    masked_paths = checkpointed(_count_masked_paths(requests))
    root_literals = _find_literal_segments(
        masked_paths.withColumnRenamed("root", "piece"), ["host"]
    )
    with_masked_root = masked_paths.join(root_literals, "host").selectExpr(
        "* EXCEPT (root, fixed)",
        "if(NOT array_contains(fixed, root), '{*}', root) AS root",
    )
    segment_literals = _find_literal_segments(
        with_masked_root.selectExpr(
            "root", "line_count", "posexplode(pieces) AS (place, piece)"
        ),
        ["root", "place"],
    )
    literals_by_root = summarise(
        segment_literals,
        ["root"],
        fixed="map_from_entries(collect_list((place, fixed)))",
    )
    mask_segment = (
        "(piece, place) -> if(NOT array_contains(fixed[place], piece), '{*}', piece)"
    )
    template = f"concat('/', root, array_join(transform(pieces, {mask_segment}), '/'))"
    return summarise(
        extend(
            join_summary(with_masked_root, literals_by_root, ["root"]),
            template=template,
        ),
        ["host", "template"],
        line_count="sum(line_count)",
        host_share="sum(line_count) / max(total)",
        example_path="min(example_path)",
    )


def _find_literal_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Return each group's ``total`` lines and literal values (``fixed``; null means keep all)."""
    value_counts = summarise(segments, [*keys, "piece"], lines="sum(line_count)")
    totals = summarise(value_counts, keys, total="sum(lines)")
    frequent_values = (
        f"collect_list(if(lines * 100 >= total * {MIN_FIXED_PERCENT}, piece, NULL))"
    )
    literals = f"if(count(*) >= {MIN_FORMS}, {frequent_values}, NULL)"
    return checkpointed(
        summarise(
            join_summary(value_counts, totals, keys), [*keys, "total"], fixed=literals
        )
    )


def _count_masked_paths(requests: DataFrame) -> DataFrame:
    """Count lines by host, root segment and remaining segments, with numbers and ids masked."""
    stripped = extend(
        requests, bare="regexp_extract(path, '^(?:[^/]*://[^/]*)?+/?([^?#]*)')"
    )
    with_root = extend(stripped, root="substring_index(bare, '/', 1)")
    subpath = f"regexp_replace(substr(bare, length(root) + 1), {literal(_ID_PATTERN)}, '{{id}}')"
    subpath = f"regexp_replace({subpath}, {literal(_NUMBER_PATTERN)}, '{{n}}')"
    path_counts = summarise(
        extend(with_root, rest=subpath),
        ["host", "root", "rest"],
        line_count="count(*)",
        example_path="concat('/', min(bare))",
    )
    return extend(path_counts, pieces="split(rest, '/')").drop("rest")
