"""Loader for the ``.sql`` files next to the jobs, which are reference implementations in DuckDB SQL.

Statements refer to snapshot tables by name, and ``${other}`` expands to ``other.sql`` as a subquery.
Jobs never run them; the tests use them to verify job output.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively inlining the statements it references."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: f"(\n{load_statement(ref)})" for ref in template.get_identifiers()}
    )
