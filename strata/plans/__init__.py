"""Warehouse jobs.

Each job takes a session and the folder holding the source tables, reads the
sources, composes operators, writes the layer tables it owns under the lake
folder, and returns a DataFrame over its result.

Beside the jobs, ``<job>.sql`` files state in plain SQL (DuckDB dialect, over
the source tables as views) what a job returns, for testing it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """The SQL statement stating what job ``name`` returns."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
