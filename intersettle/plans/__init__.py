"""End-to-end jobs and reports over the stored tables.

Some reports ship with a DuckDB statement of the same result (``<name>.sql``
beside the job's module); the tests run both over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stored as ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
