"""Reference SQL implementations of the jobs.

Each `.sql` file is stored next to the job it describes. It targets DuckDB, reads the tables in a
data directory, and favours simplicity over scalability. Tests compare job output against these
statements; the jobs themselves never run them.
"""

import re
from importlib.resources import files

# Shared views from the `operators` package, in dependency order: each may reference earlier ones.
_VIEWS = (
    "feed_entries",
    "decoded_records",
    "topic_changes",
    "topic_edits",
    "table_changes",
    "table_edits",
)


def _read_sql(package: str, name: str) -> str:
    return files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def prepend_view_definitions(statement: str) -> str:
    """Prepend a CTE for each view that the statement depends on."""
    ctes: list[str] = []
    for name in reversed(_VIEWS):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            ctes.insert(0, f"{name} AS (\n{_read_sql('editwake.operators', name)})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )


def load_sql_statement(package: str, name: str) -> str:
    """Load `<name>.sql` from a package and prepend the view definitions it needs."""
    return prepend_view_definitions(_read_sql(package, name))
