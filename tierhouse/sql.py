"""DuckDB statements of what jobs return.

Some jobs ship a ``<job>.sql`` file beside their code: a plain SQL statement
of the job's result over the raw tables (each registered as a view under its
table name). The test-suite runs them in DuckDB and compares the Spark job
with them; the files also document the rules in a second language. A
statement can read another one's result as ``<<job>>``.
"""

from __future__ import annotations

import re
from importlib import resources

PACKAGES = ("tierhouse.plans", "tierhouse.sources", "tierhouse.operators", "tierhouse.streaming")


def statements() -> dict[str, str]:
    """``{job name: SQL text}`` for every job that has a statement file."""
    out: dict[str, str] = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return {name: _expanded(text, out) for name, text in out.items()}


def _expanded(text: str, all_texts: dict[str, str]) -> str:
    return re.sub(r"<<(\w+)>>", lambda m: f"(\n{_expanded(all_texts[m[1]], all_texts)}\n)", text)
