"""Reference SQL for the jobs, one file per result, written for DuckDB over
the log tables registered as views under their table names. The test suite
runs each file and compares it with the Spark job on the same tables."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
