"""Reference SQL (DuckDB dialect) stating what each table and report holds.

Each ``<name>.sql`` file is one SELECT over the landed feeds (``patients``,
``encounters``, ``medications``) or over the warehouse tables defined by the
other files. ``statement(name)`` chains the warehouse definitions in front of
a query as common table expressions, so the result is one statement over the
landed feeds only. The tests run it in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# Warehouse definitions in dependency order; each may use those before it.
BASE = ["silver_patients", "silver_encounters", "silver_medications", "dim_patient",
        "dim_provider", "dim_diagnosis", "dim_medication", "dim_time", "fact_encounter",
        "fact_medication_admin"]

# Reports that other reports build on.
USES = {"golden_patients": ["patient_identity_clusters"]}


def text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def statement(name: str) -> str:
    """One DuckDB statement computing ``name`` from the landed feeds."""
    ctes = [f"{b} AS (\n{text(b)}\n)" for b in BASE if b != name]
    if name in BASE:
        ctes = ctes[:BASE.index(name)]
    ctes += [f"{used} AS (\n{text(used)}\n)" for used in USES.get(name, [])]
    head = ("WITH " + ",\n".join(ctes) + "\n") if ctes else ""
    return head + f"SELECT * FROM (\n{text(name)}\n) AS result"
