"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file holds DuckDB SQL over the input tables registered as views
under their own names.  The SQL is an independent statement of what a job returns (for
consolidation, the literal chain of outer joins), used to test the Spark plans.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(job: str) -> str:
    with open(os.path.join(SQL_DIR, f"{job}.sql"), encoding="utf-8") as fh:
        return fh.read()


def jobs_with_reference_sql() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
