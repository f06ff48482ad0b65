"""Plain SQL statements of what the jobs return, for checking them with another engine.

Each ``sql/NAME.sql`` states the result of the job of the same name over
the input tables registered as views under their table names (``citations``,
``deleted_citations``, ``descriptors``, ``lineitem``, ``documents``). They are
written for DuckDB and use recursive common table expressions for the
iterative jobs. A file that doesn't begin with ``WITH`` goes on from the tables of ``topic_tables.sql``.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    plans = resources.files("topicnet.plans")
    tables = (plans / "topic_tables.sql").read_text(encoding="utf-8").rstrip()
    found = {}
    for entry in sorted((plans / "sql").iterdir(), key=lambda e: e.name):
        text = entry.read_text(encoding="utf-8")
        if not text.startswith("WITH"):
            text = f"WITH RECURSIVE {tables}{'' if text.startswith('SELECT') else ','}\n{text}"
        found[entry.name.removesuffix(".sql")] = text
    return found
