"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

Each file is named for what it computes and reads the tables as views under
their own names (``bar_ticks``, ``daily_ohlc``, ...).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
