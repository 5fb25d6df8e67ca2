"""DuckDB reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file sits in a ``sql`` folder beside the module that
implements the query and reads the tables as views named after them
(``shop_orders``, ``user_actions``, ...).  Tests run the SQL with DuckDB over
the same Parquet files and compare with the Spark result; DuckDB divides
decimals as doubles, so every rounded ratio there is written as exact integer
arithmetic on cents.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
SQL_FOLDERS = (_PACKAGE / "plans" / "sql", _PACKAGE / "operators" / "sql")


def all_queries() -> dict[str, str]:
    """Query name -> SQL text."""
    out: dict[str, str] = {}
    for folder in SQL_FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text(encoding="utf-8")
    return out
