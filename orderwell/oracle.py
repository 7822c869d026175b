"""Expected-result SQL for DuckDB: statements that state what some queries return, used
to test them.

Each ``sql/<name>.sql`` file is written over views named after the landed tables
(``export_rows``, ``rule_terms`` ...). Files may read ``silver_lines``, the shared
definition of cleaned order lines in ``sql/silver_lines.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
#: Definitions that other statements read but that are not queries themselves.
SHARED = {"silver_lines", "fact_lines"}


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def expected_sql() -> dict[str, str]:
    """Query name -> one self-contained DuckDB statement."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
    return {name: _compose(name, names) for name in names if name not in SHARED}


def _references(name: str, names: list[str]) -> list[str]:
    body = _strip_comments(_text(name))
    return [n for n in names if n != name and re.search(rf"\b{n}\b", body)]


def _compose(name: str, names: list[str]) -> str:
    """The statement with every definition it reads, directly or not, as a CTE placed
    after the definitions it depends on."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _references(n, names):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _text(name)
    if not deps:
        return body
    ctes = ", ".join(f"{n} AS ({_text(n)})" for n in deps)
    return f"WITH {ctes} SELECT * FROM ({body}) AS q"


def _strip_comments(sql: str) -> str:
    return "\n".join(line.split("--", 1)[0] for line in sql.splitlines())
