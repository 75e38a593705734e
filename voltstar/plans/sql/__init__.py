"""Reference SQL of the jobs, for DuckDB over the raw feed tables.

Each ``<job>.sql`` file states in plain SQL what the job of the same name in
``voltstar.plans.jobs`` returns, over views named ``energy_returns``,
``outage_log`` and ``renewable_output``.  Tests run both and compare.  Files
whose names start with ``_`` are shared fragments, pulled in with
``{{fragment}}`` markers.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_MARKER = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``, with fragments filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    return _MARKER.sub(lambda m: reference_sql(m.group(1)), text)


def reference_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
