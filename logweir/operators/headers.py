"""Parse logs using their ``#Fields:`` headers instead of a fixed layout."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from logweir.functions.syntax import typed_array, literal
from logweir.functions.text import is_data_line
from logweir.operators.formats import Layout
from logweir.operators.frames import extend, pin
from logweir.operators.ordered import LINE_BLOCK, with_preceding_max

_HEADER_PREFIX = "#Fields:"


def read_by_headers(
    lines: DataFrame, layout: Layout, fields: Mapping[str, str]
) -> DataFrame:
    """Extract ``{column: field name}`` from each data line using the latest preceding header.

    Before an object's first header, the layout's positions apply and ``header_line_no`` is null.
    ``header_differs`` flags headers that differ from the layout. Fields missing from the header,
    or past the end of the line, are returned as empty strings.
    """
    tokens_expr = layout.split("line")
    parsed = extend(
        pin(
            lines, _names=f"if(contains(line, '{_HEADER_PREFIX}'), {tokens_expr}, NULL)"
        ),
        _own=_parse_header(layout, fields.values()),
    ).select("uri", "line_no", "line", "_own")
    with_header = with_preceding_max(
        parsed, "_header", "_own", ["uri"], "line_no", LINE_BLOCK
    )

    def build_field_expr(index: int, column: str) -> str:
        default_position = layout.positions.get(fields[column], -1)
        token = (
            f"get(_tokens, coalesce(_header.positions[{index}], {default_position}))"
        )
        return f"coalesce({token}, '') AS {column}"

    return extend(with_header.filter(is_data_line()), _tokens=tokens_expr).selectExpr(
        "uri",
        "line_no",
        "_header.line_no AS header_line_no",
        "coalesce(_header.differs, false) AS header_differs",
        *(build_field_expr(index, column) for index, column in enumerate(fields)),
    )


def _parse_header(layout: Layout, field_names: Iterable[str]) -> str:
    """Build a header struct with the fields' positions in ``_names``; null for non-header lines."""
    positions = (f"array_position(_names, {literal(name)}) - 2" for name in field_names)
    differs = f"_names <> {literal([_HEADER_PREFIX, *layout.field_names])}"
    header = f"struct(line_no, {differs} AS differs, {typed_array(positions, 'int')} AS positions)"
    return f"if(_names[0] = '{_HEADER_PREFIX}', {header}, NULL)"
