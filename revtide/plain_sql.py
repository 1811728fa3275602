"""Reference SQL queries for validating the jobs against sample data in DuckDB.

Each query is named after its job and stored in the adjacent ``sql`` directory. The queries use
naive joins and row expansion that would be too expensive for the jobs, so they share none of the
jobs' optimizations. They read the nine raw tables by name and assume the default reporting period.
Files not named after a job are shared subqueries.
"""

import re
from importlib.resources import files

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("revtide.plans", "revtide.streaming")
    for file in (files(package) / "sql").iterdir()
    if file.name.endswith(".sql")
}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load the named query, recursively inlining each ``{other_name}`` as a subquery."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{(\w+)\}", lambda match: f"(\n{load_plain_sql(match[1])})", template
    )
