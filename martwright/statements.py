"""Reference DuckDB SQL that defines each job's expected output under the default settings.

Each statement is a .sql file next to its job, and the tests compare their results. A `$name`
placeholder in a file expands to the statement with that name.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def list_statements() -> list[str]:
    """Return the names of all statements."""
    return list(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the named statement, expanded into a single query over the source tables."""
    return expand_statements(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_statements(sql: str) -> str:
    """Replace each `$name` placeholder in `sql` with the named statement as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_statement(name)})" for name in template.get_identifiers()}
    )
