"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL over the source tables
states exactly; each ``<job>.sql`` file sits beside the jobs. Tests run it over the same
tables and compare."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, read from the ``.sql`` files of this package."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
