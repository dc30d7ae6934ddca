"""Load the DuckDB reference query for each job.

Queries are stored as `sql/<job name>.sql` in the job's package. They define a job's expected output
as simply as possible, ignoring scalability, and the tests compare the jobs against them.
Within a query, the placeholder `$name` expands to another job's query.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def plain_sql(job: Callable) -> str | None:
    """Return the reference query for a job with its default parameters, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    def expand_placeholder(match: re.Match) -> str:
        (referenced_path,) = Path(__file__).parent.glob(f"*/sql/{match[1]}.sql")
        return _expand_sql_template(referenced_path)

    return re.sub(r"\$(\w+)", expand_placeholder, path.read_text(encoding="utf-8"))
