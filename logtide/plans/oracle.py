"""DuckDB statements of what some jobs return (see ``logtide.plans.sql``)."""

from __future__ import annotations

from logtide.plans.sql import available


def oracle_queries() -> dict[str, str]:
    return available()
