"""Reference SQL for each job's result.

Each job with a deterministic result has a file of the same name in the ``sql`` folder next to its
module. The queries run in DuckDB against the raw tables, with the job's default parameters and the
current time fixed at 2024-01-31 00:00 UTC. They favor simplicity over scalability, so they serve
as both a specification and a test oracle.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_DIR = Path(__file__).parent / "operators" / "sql"
INCLUDE_PATTERN = re.compile(r"^ *-- include (\w+)$", re.MULTILINE)


def get_result_sql(job: Callable) -> str | None:
    """Return the reference SQL for ``job``, or ``None`` for estimates and models."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return with_valid_record_ctes(path.read_text()) if path.exists() else None


def with_valid_record_ctes(query: str) -> str:
    """Prepend the shared CTEs (``readings``, ``alerts``, ``feed``, etc.) and expand includes."""
    sql = f"-- include valid_records\nSELECT * FROM (\n{query}\n)"
    return INCLUDE_PATTERN.sub(
        lambda match: (SHARED_SQL_DIR / f"{match[1]}.sql").read_text(), sql
    )
