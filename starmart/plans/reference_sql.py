"""Reference SQL for the report jobs, runnable in DuckDB over the five star tables.

Each ``sql/<job>.sql`` states in plain SQL what the job of the same name returns.
The tests run it in DuckDB next to the Spark job and compare the results. Queries
that read the wide table get its definition (``sql/sales_wide.sql``) as a CTE.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    text = resources.files("starmart.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    folder = resources.files("starmart.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for job ``name``."""
    body = _read(name)
    if name == "sales_wide" or "sales_wide" not in body:
        return body
    wide = f"sales_wide AS (\n{_read('sales_wide')}\n)"
    if body[:5].upper() == "WITH ":
        return f"WITH {wide},\n{body[5:]}"
    return f"WITH {wide}\n{body}"
