"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each ``<name>.sql`` file is the final SELECT of one query; ``layers.sql`` is
the shared WITH clause defining Bronze, Silver and the star over the input
tables (registered as views under their table names).  A full query is the
WITH clause followed by the SELECT.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def reference_queries() -> dict[str, str]:
    """Query name -> full DuckDB SQL (shared layer CTEs prepended)."""
    base = _read("layers.sql").strip().rstrip(";")
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name == "layers.sql":
            continue
        body = entry.read_text().strip().rstrip(";")
        out[name[:-4]] = f"{base}\n{body}"
    checks = [_read(f"check_{c}.sql").strip().rstrip(";") for c in CHECK_ORDER]
    report = " UNION ALL ".join(f"SELECT * FROM ({c})" for c in checks)
    out["validate_layers"] = f"{base}\nSELECT *, 'validate_layers' AS run_name FROM ({report})"
    anomalies = _read("count_anomalies.sql").strip().rstrip(";")
    out["quality_gate"] = (
        f"{base}\nSELECT CAST(COUNT(*) AS BIGINT) AS checks,"
        f" CAST(COUNT(*) FILTER (WHERE NOT success) AS BIGINT) AS failed_checks,"
        f" CAST((SELECT COUNT(*) FROM ({anomalies})) AS BIGINT) AS anomalies,"
        f" COUNT(*) FILTER (WHERE NOT success) = 0 AND (SELECT COUNT(*) FROM ({anomalies})) = 0 AS passed"
        f" FROM ({report})"
    )
    for name, same in ALIASES.items():
        out[name] = out[same]
    return out


# Jobs whose result equals another query's: stored-table round trips and merges.
ALIASES = {
    "write_partitioned": "refresh_silver",
    "merge_silver": "refresh_silver",
    "merge_fact": "fact_sales",
    "refresh_star": "fact_sales",
    "write_clustered": "fact_sales",
    "overwrite_table": "dim_store",
}

# The layer suites, whose union is the validation report.
CHECK_ORDER = ["row_count", "column_exists", "not_null", "unique", "regex", "in_set", "between", "references"]
