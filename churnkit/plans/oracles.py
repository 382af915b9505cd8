"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, in DuckDB over views named like the
input tables, what the Spark query of the same name returns.  They serve as
independent checks of the Spark plans; the Spark code never runs them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("churnkit.plans") / "sql"
    return {entry.name[:-4]: entry.read_text()
            for entry in sorted(folder.iterdir(), key=lambda e: e.name) if entry.name.endswith(".sql")}
