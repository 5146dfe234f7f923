"""Reference DuckDB queries, stored alongside the jobs, that independently define their expected results.

A statement can reference another by file name, as if it were a table. Alternatively, ``{name}`` inlines
a statement, giving it access to the relations defined by the outer statement. ``{name...}`` inlines it
with all of its dependencies, so that those relations can shadow its input tables.
"""

import functools
import re
from pathlib import Path


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with the statement's dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_render_sql(cte_name)})"
        for cte_name in _resolve_build_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_statement_names() -> list[str]:
    return sorted(_find_sql_files())


@functools.cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def _render_sql(name: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return build_statement(match[1]) if match[2] else _render_sql(match[1])

    return re.sub(
        r"\{([a-z_]+)(\.\.\.)?\}",
        expand_placeholder,
        _find_sql_files()[name].read_text("utf-8"),
    )


@functools.cache
def _resolve_build_order(name: str) -> tuple[str, ...]:
    """Return the statement's transitive dependencies in topological order, followed by its own name."""
    dependencies = (
        ref
        for ref in re.findall(r"\b(?:FROM|JOIN) (\w+)", _render_sql(name))
        if ref in _find_sql_files()
    )
    return (
        *dict.fromkeys(
            upstream for ref in dependencies for upstream in _resolve_build_order(ref)
        ),
        name,
    )
