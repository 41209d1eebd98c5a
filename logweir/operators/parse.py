"""Detect each object's layout and tokenize its raw lines."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from logweir.functions.syntax import case_when, literal, matches
from logweir.functions.text import is_data_line, unquoted
from logweir.functions.urls import base_name, object_name
from logweir.operators.formats import FormatRegistry, Layout
from logweir.operators.frames import extend, pin, summarise
from logweir.operators.joins import join_objects
from logweir.operators.mappers import Field, Mapper, Source, as_source
from logweir.schema import CANONICAL_COLUMNS

SourceSelector = Callable[[Mapper], Source | Field]


def with_layout(objects: DataFrame, formats: FormatRegistry) -> DataFrame:
    """Add ``file_name`` from ``uri``, and the ``layout`` inferred from it (null if unknown)."""
    # CloudFront objects are named after their distribution ID, which starts with a capital E.
    cases = [(f"startswith({base_name('file_name')}, 'E')", "cloudfront")]
    cases += [
        (f"contains(_lower, {literal(hint)})", name)
        for hint, name in formats.name_hints
    ]
    layout = case_when(
        (cond, literal(name if name in formats.names else None)) for cond, name in cases
    )
    with_names = extend(
        extend(objects, file_name=object_name("uri")), _lower="lower(file_name)"
    )
    return pin(with_names, layout=f"string({layout})").drop("_lower")


def with_layout_index(df: DataFrame, formats: FormatRegistry) -> DataFrame:
    """Add ``layout_no``, the index of the row's ``layout`` in the registry."""
    cases = (
        (f"layout = {literal(name)}", str(index))
        for index, name in enumerate(formats.names)
    )
    return pin(df, layout_no=f"int({case_when(cases)})")


def with_tokens(lines: DataFrame, formats: FormatRegistry) -> DataFrame:
    """Tokenize ``line`` according to the row's ``layout``.

    ``token_count`` is the number of tokens before padding. ``tokens`` is padded with empty strings
    to the layout's width, so that fields past the end of a short line read as empty.
    """
    split_expr = formats.switch(lambda layout: layout.split("line"), "array<string>")
    pad_count = f"{formats.constant(lambda layout: layout.width, 'int')} - size(_found)"
    tokenized = pin(with_layout_index(lines, formats), _found=split_expr)
    tokens_expr = (
        f"if({pad_count} > 0, concat(_found, array_repeat('', {pad_count})), _found)"
    )
    return pin(tokenized, token_count="size(_found)", tokens=tokens_expr).drop("_found")


def parse_lines(lines: DataFrame, formats: FormatRegistry) -> DataFrame:
    """Tokenize lines whose object name matches a registered layout, and drop the rest."""
    return with_tokens(
        with_layout(lines, formats).filter("layout IS NOT NULL"), formats
    )


def parse_as(
    lines: DataFrame, formats: FormatRegistry, layout: str, unquote: bool = False
) -> DataFrame:
    """Tokenize all lines with the given layout, regardless of object name.

    With ``unquote``, tokens are trimmed and stripped of one pair of enclosing double quotes.
    """
    layout_expr = literal(formats.layout(layout).name)
    parsed = with_tokens(
        extend(lines, file_name=object_name("uri"), layout=layout_expr), formats
    )
    if not unquote:
        return parsed
    is_plain = matches("array_join(_raw, '')", "(?>[!#-~]*)")
    tokens_expr = f"if({is_plain}, _raw, transform(_raw, token -> {unquoted('token')}))"
    return pin(parsed.withColumnRenamed("tokens", "_raw"), tokens=tokens_expr).drop(
        "_raw"
    )


def parse_mixed_versions(
    lines: DataFrame, formats: FormatRegistry, current: str, legacy: str
) -> DataFrame:
    """Tokenize objects whose names match ``current``, detecting those in the ``legacy`` layout.

    An object is legacy if more of its data lines match the legacy width than the current width.
    """
    current_formats = formats.only(current)
    match_counts = summarise(
        parse_lines(lines.filter(is_data_line()), current_formats),
        ["uri"],
        for_older=f"count_if(token_count = {formats.layout(legacy).width})",
        for_current=f"count_if(token_count = {formats.layout(current).width})",
    )
    legacy_objects = extend(
        match_counts.filter("for_older > for_current").select("uri"),
        layout=literal(legacy),
    )
    matching_lines = (
        with_layout(lines, current_formats).filter("layout IS NOT NULL").drop("layout")
    )
    versioned = join_objects(matching_lines, legacy_objects, "left").fillna(
        {"layout": current}
    )
    return with_tokens(versioned, formats)


def with_mapped_columns(
    parsed: DataFrame,
    formats: FormatRegistry,
    selectors: Mapping[str, SourceSelector],
    pinned: bool = False,
) -> DataFrame:
    """Add one column per selector, using the source it selects from the row's layout mapper.

    A bare field is parsed as the type of the matching canonical column, or else as a string.
    Fields that the layout does not declare are null. Positions are looked up per row, so layouts
    with the same conversion share a single expression.
    """
    inputs, outputs = {}, {}
    for name, selector in selectors.items():
        field_exprs, outputs[name] = _build_mapped_expr(formats, name, selector)
        inputs.update(field_exprs)
    add_columns = pin if pinned else extend
    return add_columns(extend(parsed, **inputs), **outputs).drop(*inputs)


def _build_mapped_expr(
    formats: FormatRegistry, name: str, selector: SourceSelector
) -> tuple[dict[str, str], str]:
    """Return a mapped column's input field expressions and the expression that converts them."""
    sql_type = CANONICAL_COLUMNS.get(name, "string")
    sources = {
        layout: as_source(selector(formats.mapper(layout)), sql_type)
        for layout in formats.names
    }
    max_fields = max((len(source.fields) for source in sources.values()), default=0)
    columns = [f"_{name}_field_{index}" for index in range(max_fields)]

    def get_position(index: int, layout: Layout) -> int | None:
        fields = sources[layout.name].fields
        return layout.position(fields[index]) if index < len(fields) else None

    def build_conversion_expr(layout: Layout) -> str:
        source = sources[layout.name]
        return source.convert(*columns[: len(source.fields)])

    field_exprs = {
        column: f"get(tokens, {formats.constant(partial(get_position, index), 'int')})"
        for index, column in enumerate(columns)
    }
    return field_exprs, formats.switch(build_conversion_expr, sql_type)


def field_values(formats: FormatRegistry) -> str:
    """Build an array of each declared field's raw value, in ``Layout.field_names`` order."""

    def build_values_expr(layout: Layout) -> str:
        positions = [layout.positions[name] for name in layout.field_names]
        if positions == list(range(layout.width)):
            return f"slice(tokens, 1, {formats.constant(lambda row_layout: row_layout.width, 'int')})"
        return (
            f"array({', '.join(f'get(tokens, {position})' for position in positions)})"
        )

    return formats.switch(build_values_expr, "array<string>")


def field_names(formats: FormatRegistry) -> str:
    """Build an array of field names in the same order as ``field_values``."""
    return formats.constant(lambda layout: layout.field_names, "array<string>")
