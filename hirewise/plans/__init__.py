"""Runnable hiring jobs. Each module pairs DataFrame functions with entry points
taking ``(spark, data_dir)``.

``sql/`` holds, for the read-only reports, DuckDB SQL that states the same
result independently; the tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The independent SQL statement of a report, by query name."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
