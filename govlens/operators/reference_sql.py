"""Reference SQL of the reports, for checking them on a second engine.

Each file in ``sql/`` states in plain SQL, over the input tables registered as
views under their own names, what one report returns.  A file may include
another as a subquery by writing ``@name@``.  The files are specifications,
not the implementation: the reports themselves are DataFrame plans.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"@([a-z_]+)@")


def _text(name: str) -> str:
    return resources.files("govlens.operators").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The SQL of report ``name`` with its includes expanded."""
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), _text(name))


def reference_sql_names() -> list[str]:
    """Names of every reference SQL file."""
    d = resources.files("govlens.operators").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in d.iterdir() if p.name.endswith(".sql"))
