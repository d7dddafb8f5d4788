"""Reference queries in plain DuckDB SQL that define each job's expected result.

Each query is named after its job and stored in the ``sql`` folder next to the job's module. The
queries read the raw feeds as tables, assume an as-of date of 2024-02-03 and a UTC session, and are
not designed to scale. They serve as a readable specification that each job is tested against.

Within a query, ``${name}`` expands to the query of that name as a subquery.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def load_expected_sql(job: Callable[..., object]) -> str | None:
    """Return a job's reference SQL, or None if it has none (estimates and model outputs)."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    def expand_subquery(match: re.Match) -> str:
        (subquery_path,) = Path(__file__).parent.glob(f"*/sql/{match[1]}.sql")
        return f"(\n{_expand_sql_template(subquery_path)})"

    return re.sub(r"\$\{(\w+)\}", expand_subquery, path.read_text(encoding="utf-8"))
