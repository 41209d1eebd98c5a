"""Match URLs against host and path allowlists and blocklists, without joins or Python UDFs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.syntax import is_in, literal
from logweir.llm.bloom_cascade import BloomFilterCascade
from logweir.llm.corpus import constant_array
from logweir.operators.frames import collect_at_most

VERDICTS = ("allow", "block")

# A rule shape is a (host label count, path length) pair. Each URL gets one lookup key per shape.
MAX_RULE_SHAPES = 10_000

_HOST_AND_PATH_PATTERN = literal("://([^/?#]*)([^?#]*)")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Append ``host``, ``path``, the matched ``rule`` and its ``verdict`` to rows with a ``url``.

    A rule has a ``host``, a ``path`` and a ``verdict``. It matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule takes precedence, then the one with the
    longer host, then ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    One Bloom filter cascade separates rule keys from all other candidate keys of these pages, and
    a second separates block rules from allow rules. Both are embedded in the plan as literals, so
    matching is exact, needs no shuffle and is unaffected by host skew. ``pages`` is read three
    times and must return the same URLs each time.

    A URL that is null or lacks ``://`` has an empty host and path. Only A to Z are lower-cased in
    hosts. A null rule path is treated as empty, a non-empty one gets a leading slash if needed, and
    rules without a host or a valid verdict are ignored. No rows are dropped; existing columns with
    the same names as the output columns are overwritten.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    rules = _normalise_rules(rules)
    parsed = pages.withColumns(
        {
            "host": F.expr(
                _ascii_lower(
                    f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH_PATTERN}, 1)"
                )
            ),
            "path": F.expr(
                f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH_PATTERN}, 2)"
            ),
        }
    )
    candidate_keys = _candidate_rule_keys(rules)
    rule_filter = BloomFilterCascade.of(
        rules, parsed.select(F.explode(candidate_keys).alias("key"))
    )
    block_filter = BloomFilterCascade.of(rules.filter("verdict = 'block'"), rules)

    def keep_longest_match(best: Column, key: Column) -> Column:
        is_longest = F.length(key) >= F.coalesce(F.length(best), F.lit(0))
        return F.when(is_longest & rule_filter.contains(key), key).otherwise(best)

    rule = F.col("rule")
    verdict = F.when(rule.isNull(), default).when(block_filter.contains(rule), "block")
    with_rule = parsed.withColumn(
        "rule",
        F.aggregate(candidate_keys, F.lit(None).cast("string"), keep_longest_match),
    )
    return with_rule.withColumn("verdict", verdict.otherwise("allow"))


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _normalise_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        f"host <> '' AND {is_in('verdict', VERDICTS)}"
    ).selectExpr(
        f"{_ascii_lower('host')} AS host",
        "regexp_replace(coalesce(path, ''), '^(?=[^/])', '/') AS path",
        "verdict",
    )
    return valid_rules.withColumn("key", F.concat("host", "path"))


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build lookup keys by truncating a URL to each distinct rule shape, shorter hosts first."""
    shapes = rules.selectExpr("size(split(host, '[.]'))", "length(path)").distinct()
    shape_rows = collect_at_most(shapes, MAX_RULE_SHAPES, "shapes of URL rules")
    label_counts, path_lengths = zip(*sorted(shape_rows or [(1, 0)]))

    def build_key(label_count: Column, path_length: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -label_count.cast("int")
        )
        return F.concat(domain, F.left("path", path_length.cast("int")))

    return F.zip_with(
        constant_array(label_counts), constant_array(path_lengths), build_key
    )
