"""Reference queries in DuckDB SQL for cross-checking the output of the Spark jobs.

A job's query is stored in `sql/<job name>.sql` next to the job's module. It references the input
tables by name, and may use the CTEs defined in `cleaned_inputs.sql`.
"""

from collections.abc import Callable
from importlib import resources


def build_crosscheck_sql(job: Callable) -> str | None:
    """Return the full query for a job with default arguments, or None if it has no SQL version."""
    sql_path = resources.files(job.__module__) / "sql" / f"{job.__name__}.sql"
    return with_cleaned_input_ctes(sql_path.read_text()) if sql_path.is_file() else None


def with_cleaned_input_ctes(query: str) -> str:
    """Prepend the cleaned-input CTEs to a query."""
    ctes = (resources.files(__package__) / "cleaned_inputs.sql").read_text()
    return f"{ctes}SELECT * FROM (\n{query})"
