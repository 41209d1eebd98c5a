"""Classify requests by streaming service, using ordered substring rules on host and path."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import attrgetter

from pyspark.sql import DataFrame

from logweir.functions.syntax import any_of, typed_array, case_when, literal
from logweir.operators.formats import FormatRegistry
from logweir.operators.frames import extend, pin
from logweir.operators.parse import parse_lines, with_mapped_columns

NOMATCH = "nomatch"
IS_NOMATCH = f"service = '{NOMATCH}'"


@dataclass(frozen=True, order=True)
class SubstringMatcher:
    """A substring check: ``marker`` matches if ``side`` (host or path) contains ``text``."""

    marker: str
    side: str
    text: str

    def __post_init__(self) -> None:
        if self.side not in ("host", "path"):
            raise ValueError(
                f"marker {self.marker!r}: {self.side!r} is neither host nor path"
            )

    @property
    def found(self) -> str:
        """The SQL predicate for this check on the ``host`` or ``path`` column."""
        return f"contains({self.side}, {literal(self.text)})"


@dataclass(frozen=True)
class Rule:
    """Assigns ``service`` when the ``family`` marker and, if set, the ``kind`` marker match."""

    number: int
    family: str
    kind: str | None
    service: str

    def matches(self, marker_predicate: Callable[[str], str]) -> str:
        """Build the rule's SQL condition from a function that maps markers to SQL predicates."""
        if self.kind is None:
            return marker_predicate(self.family)
        return f"({marker_predicate(self.family)} AND {marker_predicate(self.kind)})"


@dataclass(frozen=True)
class RuleSet:
    """Substring matchers and the rules that use them. The lowest-numbered matching rule applies."""

    needles: tuple[SubstringMatcher, ...] = ()
    rules: tuple[Rule, ...] = ()

    @property
    def markers(self) -> list[str]:
        """The sorted names of the markers that have at least one matcher."""
        return sorted({matcher.marker for matcher in self.needles})

    def holds(self, marker: str) -> str:
        """Build a SQL predicate that tests ``marker`` against the ``host`` and ``path`` columns."""
        return any_of(
            matcher.found for matcher in self.needles if matcher.marker == marker
        )

    def holding_markers(self) -> str:
        """Build a SQL array of the markers that match ``host`` and ``path``, in ascending order."""
        marker_exprs = (
            f"if({self.holds(marker)}, {literal(marker)}, NULL)"
            for marker in self.markers
        )
        return f"array_except({typed_array(marker_exprs, 'string')}, array(NULL))"

    def service(self, marker_predicate: Callable[[str], str]) -> str:
        """Build a CASE expression for the service, testing markers with ``marker_predicate``."""
        sorted_rules = sorted(self.rules, key=attrgetter("number"))
        branches = (
            (rule.matches(marker_predicate), literal(rule.service))
            for rule in sorted_rules
        )
        return case_when(branches, literal(NOMATCH))


def make_marker_predicate(markers: str) -> Callable[[str], str]:
    """Return a function that builds a SQL check for a marker in the ``markers`` array."""
    return lambda marker: f"array_contains({markers}, {literal(marker)})"


def with_host_and_path(parsed: DataFrame, formats: FormatRegistry) -> DataFrame:
    """Add the lower-cased, non-null ``host`` and ``path`` columns used for rule matching."""
    selectors = {"_host": attrgetter("host"), "_path": attrgetter("path")}
    mapped = with_mapped_columns(parsed, formats, selectors)
    normalised = extend(
        mapped, host="lower(coalesce(_host, ''))", path="lower(coalesce(_path, ''))"
    )
    return normalised.drop("_host", "_path")


def with_service(
    requests: DataFrame, rules: RuleSet, output_column: str = "service"
) -> DataFrame:
    """Add the service to rows with a lower-cased ``host`` and ``path``."""
    flag_columns = {
        marker: f"_marker_{index}" for index, marker in enumerate(rules.markers)
    }
    flagged = extend(
        requests,
        **{column: rules.holds(marker) for marker, column in flag_columns.items()},
    )
    service_expr = rules.service(lambda marker: flag_columns.get(marker, "false"))
    return pin(flagged, **{output_column: service_expr}).drop(*flag_columns.values())


def classify(parsed: DataFrame, formats: FormatRegistry, rules: RuleSet) -> DataFrame:
    """Add ``host``, ``path`` and ``service`` to parsed lines."""
    return with_service(with_host_and_path(parsed, formats), rules)


def classify_lines(
    lines: DataFrame, formats: FormatRegistry, rules: RuleSet
) -> DataFrame:
    """Parse and classify the raw lines that have a known layout."""
    return classify(parse_lines(lines, formats), formats, rules)
