"""Runnable jobs: each reads the studio tables under a location, runs one
operator with its parameters and returns (and, where the job publishes a
table, writes) the result.

Every job takes ``(spark, location)`` first; the remaining parameters have
defaults so the job runs as is. A ``<job>.sql`` file beside a module states
the same result in plain SQL over the tables (DuckDB dialect) and is used by
the tests to check the job.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement of a job, from ``lessonbook/plans/<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
