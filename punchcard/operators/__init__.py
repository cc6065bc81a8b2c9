"""The analyses, each a function from DataFrames to a lazy DataFrame.

Next to the modules, ``<analysis>.sql`` files state what several analyses
return as plain SQL over tables named ``purchases``, ``menu`` and ``members``
(and the feeds).  They are written in the DuckDB dialect, with the
straightforward row-level joins, and serve as independent references in tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL stating what analysis ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all analyses that have a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
