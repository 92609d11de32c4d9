"""Independent reference implementations of the plans in DuckDB SQL, over the snapshot's tables.

Each file is named after its plan. Within a file, ``${name}`` expands to the query in ``name.sql``, here or
in ``shared``, and ``${name(column)}`` expands to that file's expression with the column substituted for ARGUMENT.
"""

import re
from pathlib import Path

_FOLDER = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:\(([\w.]+)\))?\}")


def names() -> list[str]:
    """Return the sorted names of the plans that have a SQL implementation."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def render_sql(name: str, argument: str | None = None) -> str:
    """Render the SQL template ``name``, expanding its includes recursively."""
    [path] = _FOLDER.rglob(f"{name}.sql")
    template = path.read_text(encoding="utf-8").replace("ARGUMENT", argument or "")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_sql(*match.groups())})", template
    )
