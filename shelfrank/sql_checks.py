"""Reference SQL kept beside the operators, as independent checks.

Each ``*.sql`` file next to an operator module states what one query returns
over the raw tables registered as views under their names (DuckDB dialect).
Tests run the file and compare its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, from every ``*.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
