"""Reference implementations of the jobs in DuckDB SQL, using the example settings.

The statements favor clarity over scalability, and the tests compare the Spark jobs' output against
them. They read the input tables by name. ``{{name}}`` expands to the statement in ``name.sql``,
and ``{{name on 2020-07-01}}`` to the same statement with a different run date.
"""

from __future__ import annotations

import re
from importlib import resources

from rostersync.settings import EXAMPLE


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` and recursively expand its references to other statements."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(r"\{\{(\w+)(?: on ([0-9-]+))?\}\}", _expand_reference, template)


def _expand_reference(reference: re.Match[str]) -> str:
    name, run_date = reference.groups(default=str(EXAMPLE.run_date))
    return f"(\n{load_statement(name).replace(str(EXAMPLE.run_date), run_date)})"


def names() -> set[str]:
    """Return the names of all statements."""
    files = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }
