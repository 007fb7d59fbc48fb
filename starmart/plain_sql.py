"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

The statements live in the ``sql`` folder next to each package's queries, and the tests compare the
Spark results against them. They read the snapshot's tables by name. An ``{other}`` placeholder
expands to the statement of that name, and a CTE named after a table overrides that input.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_placeholders(statement: str) -> str:
    """Replace each ``{name}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{plain_sql(match[1])})", statement
    )


def plain_sql(name: str) -> str:
    """Load the named statement and expand its placeholders."""
    return expand_placeholders(_SQL_FILES[name].read_text(encoding="utf-8"))


def has_plain_sql(name: str) -> bool:
    """Return whether the named statement exists. Estimates and models have no reference SQL."""
    return name in _SQL_FILES
