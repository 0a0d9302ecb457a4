"""Reference DuckDB SQL queries that specify each job's output. Tests compare each job against its spec.

Each spec is stored in the `sql` folder next to its job. A `${name}` placeholder references the spec called `name`.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def list_spec_names() -> list[str]:
    return sorted(_FILES)


def load_spec_sql(name: str) -> str:
    """Load and expand a spec's SQL, ready to run against views named after the source tables."""
    return expand_placeholders(_FILES[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Replace each placeholder with the referenced spec as a subquery."""
    return _PLACEHOLDER.sub(lambda match: f"(\n{load_spec_sql(match[1])})", sql)
