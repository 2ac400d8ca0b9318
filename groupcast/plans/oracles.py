"""SQL statements (DuckDB dialect) of what each job with a fixed result returns.

Each ``sql/<job>.sql`` file states in plain SQL what the job of that name
returns with its default settings, over the input tables registered as
views under their own names.  Tests run both and compare.

Renewal files start with ``-- uses: renewal_panel`` and are appended to the
shared WITH-chain in ``sql/renewal_panel.sql``; a ``-- source: (...)`` line
replaces the chain's input table, e.g. to look at the feed as of a load time.
Files whose result carries the run time (``RunDate``) are compared without
that column and are not offered as whole-result oracles.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")
PANEL = "renewal_panel"
RUN_TIME_MARK = "RunDate is the run time"


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()


def oracle_text(name: str) -> str:
    """Complete SQL of the oracle for job ``name``."""
    text = _read(name)
    lines = text.splitlines()
    if not any(line.strip() == f"-- uses: {PANEL}" for line in lines):
        return text
    prefix = _read(PANEL)
    for line in lines:
        if line.startswith("-- source: "):
            prefix = prefix.replace("FROM renewal_records", "FROM " + line[len("-- source: "):].strip(), 1)
    return prefix + "\n" + text


def has_run_time(name: str) -> bool:
    return RUN_TIME_MARK in _read(name)


def oracle_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] != PANEL)


def oracle_queries() -> dict[str, str]:
    """Oracles whose whole result is fixed (no run time), by job name."""
    return {name: oracle_text(name) for name in oracle_names() if not has_run_time(name)}
