"""Reference SQL stating what a job returns, for checking the Spark jobs against another engine.

Each ``exemeta/sql/<job>.sql`` file is a plain SQL query over the collection's tables, registered
as views under their table names. Only jobs whose result plain SQL can state have one; decoding
executable headers, models, sketches and streams are checked by other tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    folder = resources.files("exemeta") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
