"""Read a folder of Parquet tables holding raw logs, settings and a warehouse snapshot."""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from logweir.operators.classify import SubstringMatcher, Rule, RuleSet
from logweir.operators.formats import FormatRegistry, Layout
from logweir.operators.frames import collect_at_most
from logweir.operators.route import Settings, route_lines
from logweir.schema import STORED_COLUMNS, to_ddl

SCHEMAS = {
    "log_lines": "uri string, line_no bigint, line string",
    "trial_lines": "uri string, line_no bigint, line string",
    "log_objects": "uri string, size_bytes bigint, arrived_at timestamp_ntz",
    "gzip_objects": "uri string, content binary",
    "ingest_runs": (
        "run_id bigint, started_at timestamp_ntz, project string, "
        "input_file_list string, txt_output_prefix string"
    ),
    "loaded_requests": to_ddl(STORED_COLUMNS),
    "layouts": "layout string, split_on string, fields_json string",
    "service_markers": "rule_set string, marker string, side string, needle string",
    "service_rules": "rule_no bigint, rule_set string, family string, kind string, service string",
    "service_routes": "service string, service_group string",
    "target_tables": "destination string, column_names array<string>",
}

# Settings are inlined into the query plan, so they must stay small.
MAX_SETTINGS_ROWS = 10_000


class DataFolder:
    """Reads ``NAME.parquet`` tables lazily, so only the tables that a job uses need to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read the named table using its schema from ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    @cached_property
    def lines(self) -> DataFrame:
        """The raw lines of the log objects in the landing area."""
        return self.table("log_lines")

    @cached_property
    def objects(self) -> DataFrame:
        """The object listing of the landing area."""
        return self.table("log_objects")

    @cached_property
    def runs(self) -> DataFrame:
        """The ingestion runs launched by the scheduler."""
        return self.table("ingest_runs")

    @cached_property
    def requests(self) -> DataFrame:
        """The requests stored by previous loads."""
        return self.table("loaded_requests")

    @cached_property
    def all_formats(self) -> FormatRegistry:
        """All declared layouts, including those that no object name resolves to."""
        return FormatRegistry(
            tuple(Layout.from_json(*row) for row in sorted(self._small("layouts")))
        )

    @cached_property
    def formats(self) -> FormatRegistry:
        """The declared layouts that have a mapper."""
        return self.all_formats.only(*self.all_formats.mappers)

    @cached_property
    def rule_sets(self) -> dict[str, RuleSet]:
        """The substring matchers and rules of each rule set, keyed by name."""
        matchers = defaultdict(list)
        rules = defaultdict(list)
        for row in sorted(set(self._small("service_markers"))):
            matchers[row.rule_set].append(
                SubstringMatcher(row.marker, row.side, row.needle)
            )
        for row in self._small("service_rules"):
            rules[row.rule_set].append(
                Rule(row.rule_no, row.family, row.kind, row.service)
            )
        names = sorted({*matchers, *rules})
        return {
            name: RuleSet(tuple(matchers[name]), tuple(rules[name])) for name in names
        }

    def rules(self, rule_set: str = "current") -> RuleSet:
        """Return the named rule set, or an empty one that matches nothing if it is undefined."""
        return self.rule_sets.get(rule_set, RuleSet())

    @cached_property
    def routes(self) -> dict[str, str]:
        """The mapping from each loaded service to its service group."""
        return dict(sorted(self._small("service_routes")))

    @cached_property
    def target_tables(self) -> dict[str, list[str]]:
        """The columns of each warehouse table, keyed by ``dataset.table``."""
        return dict(self._small("target_tables"))

    def settings(self, rule_set: str = "current") -> Settings:
        """Build the routing settings for a load using the named rule set."""
        return Settings(self.formats, self.rules(rule_set), self.routes)

    def routed_lines(self) -> DataFrame:
        """Return the raw lines with their routing outcome under the current rule set."""
        return route_lines(self.lines, self.settings(), self.target_tables)

    def _small(self, name: str) -> list[Row]:
        return collect_at_most(self.table(name), MAX_SETTINGS_ROWS, f"rows in {name}")
