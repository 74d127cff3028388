"""Reference SQL of queries whose result plain SQL can state.

Each ``<query>.sql`` file states, in DuckDB SQL over the five raw tables
(registered as views under their own names), what the query of that name
returns.  Files in ``sql_over_star`` continue ``star.sql``, which derives the
star schema; those in ``sql`` stand alone.  The test suite runs both and
compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    plans = resources.files("shelfmark.plans")
    star = (plans / "star.sql").read_text(encoding="utf-8")
    out = {}
    for folder, start in (("sql", ""), ("sql_over_star", star)):
        for item in (plans / folder).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[: -len(".sql")]] = start + item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
