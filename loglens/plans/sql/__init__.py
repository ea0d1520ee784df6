"""Reference SQL, for DuckDB, stating what each named job returns.

Each file computes one job's result over the tables registered as views under
their names (`log_lines`, `access_records`, `job_configs`). Tests run the SQL
and the Spark job on the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The text of reference query `name`, with the shared parts it names as `${part}` filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    parts = {p.stem: p.read_text() for p in (_HERE / "parts").glob("*.sql")}
    return Template(text).safe_substitute(parts) if "${" in text else text
