"""Reference DuckDB SQL defining the expected result of named queries, stored in `sql/` and checked by the tests.

`{{name}}` includes the file `name.sql`, and `{{name: text}}` also substitutes `text` for `$1` in the included file.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:: ([^{}]*))?\}\}")


def render_sql(name: str) -> str:
    """Expand a template's includes into a self-contained SQL statement over the input tables."""
    path = _SQL_FOLDER / f"{name}.sql"
    template = (
        (path if path.is_file() else _SQL_FOLDER / "parts" / f"{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: render_sql(match[1]).replace("$1", match[2] or "$1"), template
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.is_file()
    )
