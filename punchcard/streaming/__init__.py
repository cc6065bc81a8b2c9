"""Structured Streaming loaders and running results over the delivery feeds.

Next to the modules, ``<job>.sql`` files state in plain SQL (DuckDB dialect)
what each streaming job's final result is once every row has arrived.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL stating the final result of streaming job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all streaming jobs that have a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
