"""DuckDB statements that state what some jobs return, used to test them.

Each ``NAME.sql`` file holds the SQL for the job ``NAME`` with the jobs'
default parameters written in, over the tables registered as views under
their own names. Times are compared in UTC.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_statements() -> dict[str, str]:
    """Map of job name to its DuckDB SQL."""
    return {path.stem: path.read_text() for path in sorted(_HERE.glob("*.sql"))}
