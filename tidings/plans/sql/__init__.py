"""Reference DuckDB SQL that reproduces each exact job's result from the input tables.

The statements favour readability over performance and share no code with the jobs; the tests
compare their results. A ``{{name}}`` placeholder expands to the fragment ``shared/name.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
_FRAGMENT_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_statement(job_name: str) -> str:
    """Load a job's SQL statement, recursively expanding shared fragments."""
    template = _SQL_DIR.joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
    return _FRAGMENT_PATTERN.sub(
        lambda match: load_statement(f"shared/{match[1]}"), template
    )
