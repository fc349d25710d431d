"""Reference SQL of the deterministic jobs, for checking them with another engine.

Each file in ``sql/`` states, in plain SQL over the stored tables, what one job
returns.  They are brute-force definitions (dense series, explicit running
sums, exact quantiles) and serve as test oracles, not as an execution path.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
