"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

They favour readability over performance. A file's `-- uses:` line lists the queries it depends on.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the names of all SQL queries, including those used only as dependencies."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the SQL for `name` with its dependencies as CTEs. It expects views named after the input tables."""
    *dependencies, _ = dict.fromkeys(_resolve_dependencies(name))
    if not dependencies:
        return _read_sql_file(name)
    ctes = ",\n".join(f"{dep} AS (\n{_read_sql_file(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql_file(name)})"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        dep
        for line in _USES_PATTERN.findall(_read_sql_file(name))
        for dep in line.split(", ")
    ]
    return [
        *(resolved for dep in dependencies for resolved in _resolve_dependencies(dep)),
        name,
    ]
