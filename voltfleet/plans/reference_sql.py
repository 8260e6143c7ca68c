"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``NAME.sql`` file beside the job modules computes the job's result over
the raw tables registered as views under their own names.  ``@part@`` inside a
file is replaced by the text of ``part.sql`` (shared steps such as the typed
frames), so every statement is self-contained when it is run.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"@([a-z0-9_]+)@")


def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", body).strip()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("part_"))
