"""Reference implementations of the plans in plain SQL for DuckDB.

Each statement is named after its plan and reads the input tables as views. The SQL is not meant
to scale, which keeps it short enough to serve as a specification; tests compare it with the plan.
A `-- uses: a, b` header prepends the common table expressions in `shared/a.sql` and `shared/b.sql`.
"""

from __future__ import annotations

from importlib.resources import files

_USES_PREFIX = "-- uses:"


def statement_names() -> list[str]:
    """Return the sorted names of the plans that have a SQL statement."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return a plan's SQL statement with its shared CTEs prepended."""
    sql_dir = files(__name__)
    sql = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    if not sql.startswith(_USES_PREFIX):
        return sql
    includes, body = sql.removeprefix(_USES_PREFIX).split("\n", 1)
    cte_paths = (
        sql_dir / "shared" / f"{include.strip()}.sql" for include in includes.split(",")
    )
    ctes = ",\n".join(path.read_text(encoding="utf-8").strip() for path in cte_paths)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"
