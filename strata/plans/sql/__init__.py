"""Reference SQL (DuckDB dialect) stating what queries return.

``layers.sql`` defines the retail layers over the landing tables as named
subqueries; each ``<query>.sql`` selects a query's result from them.
:func:`reference_sql` joins the two into one statement.  The statements are
used as independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


PARTIAL = "_without_load_time"


def partial_names() -> list[str]:
    """Queries with reference SQL for every column but their load times."""
    return sorted(p.name[:-4 - len(PARTIAL)] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(f"{PARTIAL}.sql"))
