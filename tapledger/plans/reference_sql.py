"""Reference SQL for queries whose result plain SQL states directly.

Each ``NAME.sql`` beside the query code computes the same result as the
query ``NAME`` over the input tables registered as views under their own
names (DuckDB dialect). Tests compare both on small tables.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("tapledger.plans", "tapledger.operators", "tapledger.sources")


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
