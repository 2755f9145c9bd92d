"""DuckDB-dialect SQL stating what some reports and audits return.

Each ``.sql`` file beside this module is named for the query it states, with
that query's default parameters, over views named like the tables.  The
statements serve as independent checks of the DataFrame implementations.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text of ``{name}.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
