"""Reference SQL for the batch jobs, one ``{job}.sql`` file per job.

Each statement computes the same result as the Spark job of that name over
the raw tables registered as views under their own names (for example in
DuckDB).  They serve as independent checks of the Spark plans: the SQL is
written from the definition of each result, not from the Spark code.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a reference statement."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
