"""Reference SQL definitions of the predefined queries.

Each package keeps its definitions in its `sql` directory. They use the DuckDB dialect and query views named
after the warehouse tables. They favor clarity over scalability; the tests compare the Spark results against them.
A `${name}` placeholder expands to the definition with that name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definition_files() -> dict[str, Path]:
    """Return a mapping from definition name to SQL file path."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition, recursively expanding its `${name}` placeholders."""
    template = definition_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: load_sql_definition(match[1]), template)
