"""Access to the reference SQL kept beside each query.

Each ``<name>.sql`` file next to a query's code states, in plain SQL over the
input tables, what that query returns.  Tests run it on an independent engine
and compare the results with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """The text of ``<name>.sql`` in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
