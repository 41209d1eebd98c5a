"""Reports that validate the declared layouts against the logs that the CDNs deliver."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from logweir.functions.syntax import typed_array, literal
from logweir.functions.text import (
    as_double,
    as_integer,
    is_data_line,
    is_present,
    split_on_tabs,
)
from logweir.functions.times import from_millis
from logweir.operators.canonical import parse_canonical_records
from logweir.operators.formats import FormatRegistry, Layout
from logweir.operators.frames import extend, pin, summarise
from logweir.operators.mappers import Field, Mapper, as_source
from logweir.operators.parse import (
    field_names,
    field_values,
    parse_lines,
    with_layout,
    with_mapped_columns,
)
from logweir.schema import CANONICAL_COLUMNS, MAPPED_COLUMNS

OUT_OF_BOUNDS = "[OUT OF BOUNDS]"


def spot_check_layout(
    objects: DataFrame, lines: DataFrame, layout: Layout, suffix: str, seed: int = 0
) -> DataFrame:
    """Sample one line per object whose URI ends in ``suffix`` and label its tokens by field."""

    def format_field(name: str) -> str:
        token = f"coalesce(get(tokens, {layout.positions[name]}), '{OUT_OF_BOUNDS}')"
        return f"concat({literal(name)}, '=', {token})"

    has_suffix = f"endswith(uri, {literal(suffix)})"
    sampled_lines = summarise(
        lines.filter(has_suffix),
        ["uri"],
        line_count="count(*)",
        pick=f"min_by(struct(line_no, line), xxhash64({seed}, uri, line_no))",
    )
    samples = objects.filter(has_suffix).join(sampled_lines, "uri", "left")
    fields = typed_array(map(format_field, layout.field_names), "string")
    return extend(
        samples, tokens=f"nullif({layout.split('pick.line')}, array(''))"
    ).selectExpr(
        "uri",
        "coalesce(line_count, 0) AS line_count",
        "pick.line_no AS line_no",
        "tokens",
        f"if(tokens IS NULL, NULL, {fields}) AS field_values",
    )


def detect_width_drift(lines: DataFrame, formats: FormatRegistry) -> DataFrame:
    """Compare the token counts of each object's data lines with its layout's expected width."""
    parsed = parse_lines(lines.filter(is_data_line()), formats)
    width_counts = summarise(
        extend(
            parsed, expected_width=formats.constant(lambda layout: layout.width, "int")
        ),
        ["uri", "layout", "expected_width", "token_count"],
        lines="count(*)",
        first_line_no="min(line_no)",
    )
    object_stats = summarise(
        width_counts,
        ["uri", "layout", "expected_width"],
        data_lines="sum(lines)",
        usual_width="min_by(token_count, struct(-lines, token_count))",
        short_lines="sum(if(token_count < expected_width, lines, 0))",
        long_lines="sum(if(token_count > expected_width, lines, 0))",
        first_odd_line_no="min(if(token_count <> expected_width, first_line_no, NULL))",
    )
    return object_stats.selectExpr(
        "uri",
        "layout",
        "data_lines",
        "expected_width",
        "usual_width",
        "short_lines",
        "long_lines",
        "usual_width <> expected_width AS drifted",
        "first_odd_line_no",
    )


def profile_fields(lines: DataFrame, formats: FormatRegistry) -> DataFrame:
    """Profile each raw field: missing, numeric and distinct value counts, and maximum length."""
    parsed = parse_lines(lines.filter(is_data_line()), formats)
    exploded = parsed.selectExpr(
        "layout_no", f"posexplode({field_values(formats)}) AS (field, value)"
    )
    # Pre-aggregating by value gives an exact distinct count and checks each value only once.
    value_counts = summarise(
        exploded, ["layout_no", "field", "value"], copies="count(*)"
    )
    metrics = {
        "value_count": "sum(copies)",
        "empty_values": "sum(if(value = '', copies, 0))",
        "dash_values": "sum(if(value = '-', copies, 0))",
        "integer_values": f"sum(if({as_integer('value')} IS NULL, 0, copies))",
        "number_values": f"sum(if({as_double('value')} IS NULL, 0, copies))",
        "distinct_values": "count(*)",
        "max_length": "max(length(value))",
    }
    return summarise(value_counts, ["layout_no", "field"], **metrics).selectExpr(
        f"{formats.constant(lambda layout: layout.name, 'string')} AS layout",
        f"{field_names(formats)}[field] AS field_name",
        *metrics,
    )


def count_conversion_losses(lines: DataFrame, formats: FormatRegistry) -> DataFrame:
    """Count malformed values that are cast to null, per layout and numeric column.

    These lines are still loaded, so a CDN that starts logging ``12ms`` instead of ``12`` would
    otherwise go unnoticed.
    """
    numeric_cols = [
        column for column in MAPPED_COLUMNS if CANONICAL_COLUMNS[column] != "string"
    ]
    records = parse_canonical_records(lines, formats, numeric_cols)
    field_getters = {
        f"_{column}": partial(_get_primary_field, column) for column in numeric_cols
    }
    stack_args = ", ".join(
        f"'{column}', _{column}, {column} IS NULL" for column in numeric_cols
    )
    raw_values = with_mapped_columns(records, formats, field_getters).selectExpr(
        "layout",
        f"stack({len(numeric_cols)}, {stack_args}) AS (column_name, text, is_lost)",
    )
    value_counts = summarise(
        extend(
            raw_values.filter(is_present("text")), lost_text="if(is_lost, text, NULL)"
        ),
        ["layout", "column_name", "lost_text"],
        copies="count(*)",
    )
    return summarise(
        extend(value_counts, lost="if(lost_text IS NULL, 0, copies)"),
        ["layout", "column_name"],
        logged_values="sum(copies)",
        lost_values="sum(lost)",
        commonest_lost_text="min(struct(-lost, lost_text)).lost_text",
    )


def _get_primary_field(column: str, mapper: Mapper) -> Field:
    return as_source(mapper.columns.get(column)).fields[0]


def infer_layouts_by_content(lines: DataFrame, formats: FormatRegistry) -> DataFrame:
    """Infer each object's layout from its content and compare it with the one its name implies.

    The inferred layout must match a majority of the data lines. A line matches if it has exactly
    the layout's width and a valid timestamp. Tab-delimited layouts take precedence because
    splitting on tabs is the stricter check.
    """
    token_cols = {
        layout.split: f"_tokens_{i}" for i, layout in enumerate(formats.layouts)
    }

    def match_count_expr(layout: Layout) -> str:
        tokens = token_cols[layout.split]
        time_source = formats.mapper(layout.name).time
        fields = (
            f"get({tokens}, {layout.position(field)})" for field in time_source.fields
        )
        has_time = f"{from_millis(time_source.convert(*fields))} IS NOT NULL"
        return f"count_if(size({tokens}) = {layout.width} AND {has_time})"

    def candidate_expr(count_col: str, layout: Layout) -> str:
        sort_key = f"{int(layout.split is not split_on_tabs)}, -{count_col}, {literal(layout.name)}"
        return f"if(2 * {count_col} > data_lines, struct({sort_key}), NULL)"

    tokenised = pin(
        lines.filter(is_data_line()),
        **{name: split_fn("line") for split_fn, name in token_cols.items()},
    )
    count_aggs = {
        f"_fits_{i}": match_count_expr(layout)
        for i, layout in enumerate(formats.layouts)
    }
    objects = with_layout(
        summarise(tokenised, ["uri"], data_lines="count(*)", **count_aggs), formats
    )
    candidates = typed_array(
        map(candidate_expr, count_aggs, formats.layouts),
        "struct<loose int, negated bigint, name string>",
    )
    return extend(objects, best=f"array_min({candidates})").selectExpr(
        "uri",
        "data_lines",
        "-best.negated AS fitting_lines",
        "best.name AS content_layout",
        "layout AS name_layout",
        "best IS NOT NULL AND best.name IS DISTINCT FROM layout AS misnamed",
    )
