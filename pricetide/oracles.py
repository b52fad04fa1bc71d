"""Expected-result SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each statement reads the input tables as views named after them. The files
sit beside the job code in ``pricetide/plans/sql``.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    folder = resources.files("pricetide") / "plans" / "sql"
    if not folder.is_dir():
        return out
    for item in folder.iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
