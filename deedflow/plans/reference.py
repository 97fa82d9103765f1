"""Reference SQL of the jobs, as DuckDB statements over the input tables.

Each ``<name>.sql`` file beside the jobs states what one job returns, written
independently of the Spark plan, over views named like the input tables.
Tests run both and compare; they are the executable specification.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text of one job."""
    return (_FOLDER / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in _FOLDER.glob("*.sql"))
