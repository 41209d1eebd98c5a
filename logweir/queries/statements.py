"""DuckDB reference SQL that defines the expected query results independently of Spark."""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load each ``NAME.sql`` as a complete statement, with its ``uses`` dependencies as CTEs."""
    files = [
        file for sql_dir in (SQL_FOLDER, *extra_dirs) for file in sql_dir.glob("*.sql")
    ]
    sql_by_name = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                [
                    *(cte for dep in direct_deps for cte in resolve_dependencies(dep)),
                    name,
                ]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
            for cte in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
