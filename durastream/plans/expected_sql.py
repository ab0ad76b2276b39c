"""Expected-result SQL for the jobs whose results SQL can state.

Each file ``sql/<job>.sql`` computes, over the tables registered as views
under their own names, what the job of that name returns.  The files are
written for DuckDB with the session time zone set to UTC and serve as an
independent statement of each job's result in the tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """Job name to expected-result SQL."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
