"""Reference SQL (DuckDB dialect) of the jobs, gathered from the modules beside each job."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text over the tables registered as views under their names."""
    from tripwise.plans import monitoring_sql, requests_sql, trips_sql
    out: dict[str, str] = {}
    for module in (trips_sql, monitoring_sql, requests_sql):
        out.update(module.REFERENCE_SQL)
    return out
