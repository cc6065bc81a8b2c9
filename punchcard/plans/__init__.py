"""Jobs that read a data folder, run analyses or loads, and write results.

Next to the modules, ``<job>.sql`` files state in plain SQL (DuckDB dialect)
what the feed jobs return; tests compare the jobs with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL stating what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
