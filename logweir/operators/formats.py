"""Registry of log formats: how each is detected, tokenized and mapped to canonical columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from logweir.functions.syntax import case_when, is_in, literal
from logweir.functions.text import split_on_tabs, split_on_whitespace
from logweir.operators.mappers import BUILT_IN_MAPPERS, Field, Mapper

SPLITTERS = {"tab": split_on_tabs, "whitespace": split_on_whitespace}

# (substring of the lower-cased object name, layout name) pairs. The first match wins.
NAME_HINTS = (
    ("aws", "cloudfront_legacy"),
    ("akamai", "akamai"),
    ("raiway", "raiway"),
    ("sn-", "housecdn"),
)


@dataclass(frozen=True)
class Layout:
    """How a line is split into tokens, and the zero-based position of each named field."""

    name: str
    split: Callable[[str], str]
    positions: Mapping[str, int]

    @classmethod
    def from_json(cls, name: str, split_on: str, fields_json: str) -> Layout:
        """Build a layout from a JSON object that maps field names to positions."""
        if split_on not in SPLITTERS:
            raise ValueError(
                f"layout {name!r}: split_on must be one of {sorted(SPLITTERS)}"
            )
        positions = json.loads(fields_json)
        if not isinstance(positions, dict) or not all(
            type(position) is int and position >= 0 for position in positions.values()
        ):
            raise ValueError(
                f"layout {name!r}: fields must map names to positions from 0"
            )
        return cls(name, SPLITTERS[split_on], positions)

    def position(self, field: Field) -> int:
        """Return the position of the field's first alias declared in this layout, or -1."""
        aliases = field if isinstance(field, tuple) else (field,)
        return next(
            (self.positions[alias] for alias in aliases if alias in self.positions), -1
        )

    @property
    def field_names(self) -> list[str]:
        """Field names sorted by position, then by name, since two names may share a position."""
        return sorted(self.positions, key=lambda name: (self.positions[name], name))

    @property
    def width(self) -> int:
        """The number of tokens in a complete line."""
        return max(self.positions.values(), default=-1) + 1


@dataclass(frozen=True)
class FormatRegistry:
    """A set of layouts with their mappers and name hints.

    The generated SQL expressions read the ``layout_no`` column, the index of a row's layout, so
    that lines of all layouts are handled in a single scan.
    """

    layouts: tuple[Layout, ...]
    mappers: Mapping[str, Mapper] = field(default_factory=lambda: BUILT_IN_MAPPERS)
    name_hints: tuple[tuple[str, str], ...] = NAME_HINTS

    @property
    def names(self) -> list[str]:
        """Layout names, indexed by ``layout_no``."""
        return [layout.name for layout in self.layouts]

    def layout(self, name: str) -> Layout:
        """Return the named layout, or raise ``LookupError`` if it is not declared."""
        if name not in self.names:
            raise LookupError(f"no layout named {name!r}; known layouts: {self.names}")
        return self.layouts[self.names.index(name)]

    def mapper(self, name: str) -> Mapper:
        """Return the named layout's mapper, or raise ``LookupError`` if none is registered."""
        if name not in self.mappers:
            raise LookupError(
                f"layout {name!r} has no mapper; add one with Formats.with_vendor"
            )
        return self.mappers[name]

    def only(self, *names: str) -> FormatRegistry:
        """Return a copy restricted to the named layouts. All others are treated as unknown."""
        return replace(
            self,
            layouts=tuple(layout for layout in self.layouts if layout.name in names),
        )

    def with_vendor(
        self, layout: Layout, mapper: Mapper, name_hint: str
    ) -> FormatRegistry:
        """Return a copy with an additional vendor whose object names contain ``name_hint``."""
        if layout.name in self.mappers:
            raise ValueError(f"layout {layout.name!r} already has a mapper")
        return FormatRegistry(
            (
                *(
                    existing
                    for existing in self.layouts
                    if existing.name != layout.name
                ),
                layout,
            ),
            {**self.mappers, layout.name: mapper},
            (*self.name_hints, (name_hint.lower(), layout.name)),
        )

    def constant(self, get_value: Callable[[Layout], object], sql_type: str) -> str:
        """Build an expression that looks up a constant by the row's layout."""
        values = [get_value(layout) for layout in self.layouts]
        return f"get(CAST({literal(values)} AS ARRAY<{sql_type}>), layout_no)"

    def switch(self, build_expr: Callable[[Layout], str], sql_type: str) -> str:
        """Build a CASE expression on the row's layout, deduplicating identical branches."""
        indices_by_expr: dict[str, list[int]] = {}
        for index, layout in enumerate(self.layouts):
            indices_by_expr.setdefault(build_expr(layout), []).append(index)
        if not indices_by_expr:
            return f"CAST(NULL AS {sql_type})"
        *branches, default = sorted(
            indices_by_expr, key=lambda expr: len(indices_by_expr[expr])
        )
        return case_when(
            ((is_in("layout_no", indices_by_expr[expr]), expr) for expr in branches),
            default,
        )
