"""Infer a layout and column mapping for an unknown vendor's log files by profiling their values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.json_lines import flatten_json_members
from logweir.functions.syntax import typed_array, case_when, is_in, literal, matches
from logweir.functions.text import (
    as_double,
    is_data_line,
    is_present,
    percent_decoded,
    split_on_tabs,
    split_on_whitespace,
)
from logweir.functions.urls import base_name
from logweir.operators.formats import FormatRegistry, Layout
from logweir.operators.frames import extend, pin, summarise
from logweir.operators.joins import broadcast_if_small
from logweir.operators.mappers import as_source
from logweir.operators.ordered import top_n_per_group, over
from logweir.operators.parse import parse_lines, with_layout
from logweir.schema import CANONICAL_COLUMNS, MAPPED_COLUMNS
from logweir.session import checkpointed

MIN_SIMILARITY = 0.5

# Candidate delimiters and their split expressions, in tie-break order.
_DELIMITERS = {
    "json": f"{flatten_json_members('line')}.value",
    "tab": split_on_tabs("line"),
    "pipe": "split(line, '[|]')",
    "semicolon": "split(line, ';')",
    "comma": "split(line, ',')",
    "whitespace": split_on_whitespace("line"),
}

# Words are hashed into this many buckets, which bounds a field's profile even if it holds ids.
_WORD_HASH_BUCKETS = 1 << 16

_DURATION_COLUMNS = ("turnaround_time", "transfer_time")
_FIELD_KEYS = ["feed", "delimiter", "field"]
_REFERENCE_KEYS = ["like_layout", "canonical_column"]
_PROPOSAL_COLUMNS = ["canonical_column", "like_layout", "resemblance"]


def infer_layouts(
    lines: DataFrame, formats: FormatRegistry, stored: DataFrame
) -> DataFrame:
    """Run ``infer_feed_mappings`` on files of unknown layout, grouped by name with ids masked."""
    unknown_lines = with_layout(lines, formats).filter("layout IS NULL")
    feed = (
        f"regexp_replace({base_name('file_name')}, '[A-Za-z]*[0-9][0-9A-Za-z]*', '#')"
    )
    return infer_feed_mappings(extend(unknown_lines, feed=feed), lines, formats, stored)


def infer_feed_mappings(
    unknown_lines: DataFrame,
    lines: DataFrame,
    formats: FormatRegistry,
    stored: DataFrame,
) -> DataFrame:
    """Return one row per ``feed`` and field in ``unknown_lines``, with a proposed column mapping.

    The ``delimiter`` is the one that splits most lines into the same number of fields. Each field
    is compared, by the overlap of value pattern distributions, with each CDN's stored columns and
    with its raw timestamps and URLs in ``lines``. Fields are then greedily matched to columns in
    descending order of ``resemblance`` (0 to 1). A field's ``canonical_column`` is null if no
    unassigned column is similar enough.
    """
    data_lines = lines.filter(is_data_line())
    feed_lines = checkpointed(
        unknown_lines.filter(is_data_line()).select("feed", "line")
    )
    values = _extract_field_values(
        feed_lines.join(broadcast_if_small(_detect_delimiters(feed_lines)), "feed")
    )
    position_stats = summarise(
        values,
        [*_FIELD_KEYS, "position"],
        lines="count(*)",
        variety="approx_count_distinct(value) / count(*)",
        magnitude=f"avg(log1p({as_double('value')}))",
        example=f"max(if({is_present('value')}, (xxhash64(line), value), NULL))",
    )
    field_stats = summarise(
        position_stats,
        _FIELD_KEYS,
        position="max_by(position, (lines, position))",
        example="max(example).value",
        magnitude="max(magnitude)",
        variety="max(variety)",
    )

    reference = _extract_stored_values(stored).union(
        _extract_raw_values(data_lines, formats)
    )
    reference = _compute_pattern_shares(reference, _REFERENCE_KEYS, "known_share")
    level_overlaps = (
        f"sum(if(level = {level}, least(share, known_share), 0))" for level in (0, 1)
    )
    similarities = summarise(
        _compute_pattern_shares(values, _FIELD_KEYS, "share").join(
            reference, ["level", "pattern"]
        ),
        [*_FIELD_KEYS, *_REFERENCE_KEYS],
        resemblance=f"round(sqrt({' * '.join(level_overlaps)}), 6)",
    )
    proposals = _disambiguate_columns(
        field_stats.join(
            _match_fields_greedily(similarities), ["feed", "field"], "left"
        )
    )
    return proposals.select(
        "feed", "delimiter", "position", "field", "example", *_PROPOSAL_COLUMNS
    )


def _disambiguate_columns(proposals: DataFrame) -> DataFrame:
    """Resolve ambiguous duration and IP address mappings within each feed.

    The longest duration maps to ``turnaround_time``. A high-cardinality ``edge_ip`` is remapped to
    ``client_ip`` if the feed has none.
    """
    is_duration = is_in("canonical_column", _DURATION_COLUMNS)
    duration_rank = (
        f"row_number() {over(['feed', is_duration], 'magnitude DESC, field')}"
    )
    lacks_client_ip = (
        "count_if(canonical_column = 'client_ip') OVER (PARTITION BY feed) = 0"
    )
    corrections = [
        (is_duration, f"get({literal(_DURATION_COLUMNS)}, {duration_rank} - 1)"),
        (
            f"canonical_column = 'edge_ip' AND variety > 0.1 AND {lacks_client_ip}",
            "'client_ip'",
        ),
    ]
    column_expr = case_when(corrections, "canonical_column")
    return proposals.selectExpr(
        "* EXCEPT (canonical_column)", f"{column_expr} AS canonical_column"
    )


def _match_fields_greedily(similarities: DataFrame) -> DataFrame:
    """Match fields to columns one-to-one within each feed, highest similarity first."""
    above_threshold = similarities.filter(f"resemblance >= {MIN_SIMILARITY}")
    column_keys = ["feed", "canonical_column"]
    best_matches = top_n_per_group(
        above_threshold, [*column_keys, "field"], "-resemblance, like_layout", 1
    )
    # With n columns, other columns claim at most n - 1 fields, so n candidates per column suffice.
    max_candidates = len(CANONICAL_COLUMNS)
    candidates = top_n_per_group(
        best_matches.drop("place"), column_keys, "-resemblance, field", max_candidates
    )
    ranked_pairs = f"sort_array(collect_list((-resemblance AS rank, field, {', '.join(_PROPOSAL_COLUMNS)})))"
    has_conflict = (
        "array_contains(chosen.field, pair.field)"
        " OR array_contains(chosen.canonical_column, pair.canonical_column)"
    )
    merge_lambda = (
        f"(chosen, pair) -> if({has_conflict}, chosen, concat(chosen, array(pair)))"
    )
    pairs_by_feed = summarise(candidates, ["feed"], pairs=ranked_pairs)
    return pairs_by_feed.selectExpr(
        "feed", f"inline(aggregate(pairs, slice(pairs, 1, 0), {merge_lambda}))"
    )


def _detect_delimiters(feed_lines: DataFrame) -> DataFrame:
    width_exprs = ", ".join(
        f"size({split_expr})" for split_expr in _DELIMITERS.values()
    )
    widths = feed_lines.selectExpr(
        "feed", f"posexplode(array({width_exprs})) AS (preference, width)"
    )
    delimiter_scores = summarise(
        widths.groupBy("feed", "preference", "width").count(),
        ["feed", "preference"],
        splits_most="2 * sum(if(width > 1, count, 0)) > sum(count)",
        merit="max(count * ln(greatest(width, 1)))",
        usual_width="max_by(width, (count, width))",
    )
    delimiter_scores = extend(
        delimiter_scores, delimiter=f"{literal(list(_DELIMITERS))}[preference]"
    )
    order_by = "(delimiter = 'json' AND splits_most) DESC, merit DESC, preference"
    return top_n_per_group(delimiter_scores, ["feed"], order_by, 1).select(
        "feed", "delimiter", "usual_width"
    )


def _extract_field_values(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per value, naming JSON fields by key and others by position.

    Delimited lines with an unexpected number of fields are skipped.
    """
    tokenised = extend(
        lines,
        names=f"if(delimiter = 'json', {flatten_json_members('line')}.key, NULL)",
        tokens=case_when(
            (f"delimiter = '{name}'", split_expr)
            for name, split_expr in _DELIMITERS.items()
        ),
    )
    valid_tokens = "if(delimiter = 'json' OR size(tokens) = usual_width, tokens, NULL)"
    values = tokenised.selectExpr(
        "*", f"posexplode({valid_tokens}) AS (position, value)"
    )
    return extend(values, field="coalesce(names[position], concat('field_', position))")


def _extract_stored_values(stored: DataFrame) -> DataFrame:
    def to_log_string(column: str) -> str:
        if CANONICAL_COLUMNS[column] in ("float", "double"):
            return f"if({column} % 1 = 0, string(try_cast({column} AS BIGINT)), string({column}))"
        return f"string({column})"

    string_values = typed_array(map(to_log_string, MAPPED_COLUMNS), "string")
    unpivoted = stored.selectExpr(
        "layout", f"posexplode({string_values}) AS (index, value)"
    )
    named_values = unpivoted.selectExpr(
        "layout", f"{literal(MAPPED_COLUMNS)}[index]", "value"
    )
    return named_values.toDF(*_REFERENCE_KEYS, "value").filter(is_present("value"))


def _extract_raw_values(lines: DataFrame, formats: FormatRegistry) -> DataFrame:
    """Extract timestamps and URLs from raw lines, since they are stored in a different format."""

    def build_value_map(layout: Layout) -> str:
        mapper = formats.mapper(layout.name)
        fields = dict(zip(("request_time", "date_start"), reversed(mapper.time.fields)))
        fields["request_path"] = as_source(mapper.path).fields[0]
        positions = {column: layout.position(field) for column, field in fields.items()}
        entries = ", ".join(
            f"'{column}', get(tokens, {index})" for column, index in positions.items()
        )
        return f"map({entries})"

    value_map = formats.switch(build_value_map, "map<string, string>")
    return parse_lines(lines, formats).selectExpr("layout", f"explode({value_map})")


def _compute_pattern_shares(
    values: DataFrame, field: list[str], share: str
) -> DataFrame:
    """Compute each field's pattern distribution at two levels: words and format signatures.

    Digits are masked, except in short codes and the leading digit of an integer. A format signature
    encodes a value's punctuation, dot count, presence of letters and digits, and approximate
    length. Raw values are never shuffled.
    """
    # Recent epoch timestamps share one pattern, whether in seconds, fractional seconds or millis.
    is_epoch = matches("value", "1[0-9]{9}(?:[.]?[0-9]{3})?")
    mask_expr = case_when(
        [
            ("octet_length(value) <= 3", "lower(value)"),
            (is_epoch, "'<epoch>'"),
            (matches("value", "[0-9]+"), "rpad(left(value, 1), length(value), '9')"),
        ],
        f"regexp_replace(lower({percent_decoded('value')}), '[0-8]', '9')",
    )
    masked = pin(
        values.filter(is_present("value")).select(*field, "value"), text=mask_expr
    )
    words = "regexp_extract_all(text, '[a-z]+|[0-9]+', 0)"
    punctuation_checks = [f"contains(text, '{char}')" for char in "/:=-"]
    char_checks = ["text RLIKE '[a-z]'", "text RLIKE '[0-9]'", *punctuation_checks]
    dot_count = "least(octet_length(text) - octet_length(replace(text, '.')), 2)"
    char_flags = ", ".join(f"int({check})" for check in char_checks)
    signature = f"concat({char_flags}, {dot_count}, floor(log(4, length(text))))"
    levels = f"posexplode(array({words}, array({signature}))) AS (level, patterns)"
    exploded = extend(masked.selectExpr(*field, levels), word="explode(patterns)")
    patterns = extend(exploded, pattern=f"pmod(hash(word), {_WORD_HASH_BUCKETS})")
    counts = checkpointed(
        summarise(patterns, [*field, "level", "pattern"], count="count(*)")
    )
    totals = summarise(counts, [*field, "level"], total="sum(count)")
    shares = counts.join(totals, [*field, "level"])
    return shares.selectExpr(*field, "level", "pattern", f"count / total AS {share}")
