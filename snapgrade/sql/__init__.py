"""DuckDB statements of what some jobs return, used to test the Spark jobs.

``common.sql`` states the reading rules once as a chain of named
sub-queries over views named after the input tables; each ``<job>.sql``
holds that job's final SELECT.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "common.sql"
    )


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for one job."""
    return "WITH\n" + _read("common") + "\n" + _read(name)


def over_common(select: str) -> str:
    """A statement that runs ``select`` over the shared reading rules."""
    return "WITH\n" + _read("common") + "\n" + select
