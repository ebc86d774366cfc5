"""Reference SQL (DuckDB dialect) stating what the main queries return.

Each ``.sql`` file here is an independent statement of one result over the
input tables, used by the tests to check the Spark jobs: the SQL starts
from the typed rules, not from the Spark code.  ``with_warehouse`` puts the
staging, fact and dimension statements in front of a report statement so
that it runs over the base tables alone.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def with_warehouse(report: str) -> str:
    """``report`` (which reads ``staging``, ``fact`` and ``dim_restaurant``) over the base tables."""
    head = (
        f"WITH staging AS ({load('staging_table')}),\n"
        f"fact AS ({load('order_fact')}),\n"
        f"dim_restaurant AS ({load('restaurant_dimension')})"
    )
    body = "\n".join(line for line in report.splitlines() if not line.startswith("--")).strip()
    if body[:5].upper() == "WITH ":
        return f"{head},\n{body[5:]}"
    return f"{head}\n{body}"
