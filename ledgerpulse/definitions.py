"""Reference definitions of the queries, in plain DuckDB SQL over the raw tables.

The statements live in each package's `sql` folder. They favour clarity over speed, and the tests
compare the Spark jobs' results against them. `${name}` is a placeholder for another statement.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_SQL_FILES)


def render_sql(name: str, **overrides: str) -> str:
    """Render a statement, expanding placeholders recursively from `overrides` or the SQL files."""
    if name in overrides:
        return overrides[name]
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    substitutions = {
        key: render_sql(key, **overrides) for key in template.get_identifiers()
    }
    return template.substitute(substitutions)
