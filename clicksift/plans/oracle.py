"""DuckDB SQL that states exactly what some queries return.

Each ``sql/<name>.sql`` file reads the tables as views named after them
(``web_hits``, ``bot_registry``...) and computes the same rows as the query
of that name. Tests run both and compare. Queries whose result depends on
Java regex semantics, models or sampling have no SQL here.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries(as_of: dt.date) -> dict[str, str]:
    """The SQL by query name, for reports dated ``as_of``."""
    return {p.stem: p.read_text().replace("{as_of}", as_of.isoformat()) for p in sorted(SQL_DIR.glob("*.sql"))}
