"""Reference implementations in plain DuckDB SQL that define each query's expected output.

A query's specification is ``sql/<query>.sql`` in its package. It favors clarity over performance,
and the tests compare the Spark job's output against it. It reads the input tables through views of
the same name, and may use the relations in ``shared_relations.sql``. The files are loaded from a
source checkout; they are not included in the installed package.
"""

import re
from dataclasses import dataclass
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_OPEN_COLUMNS_PATTERN = re.compile(r"^-- open columns: (.+)$", re.MULTILINE)


@dataclass(frozen=True)
class Specification:
    """A reference query. ``open_columns`` are implementation-defined keys that ``sql`` omits."""

    sql: str
    open_columns: tuple[str, ...]


def load_specifications() -> dict[str, Specification]:
    """Load all specifications, keyed by query name."""
    shared_sql = (_PACKAGE_DIR / "shared_relations.sql").read_text(encoding="utf-8")
    specs = {}
    for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql")):
        query_sql = path.read_text(encoding="utf-8")
        columns_match = _OPEN_COLUMNS_PATTERN.search(query_sql)
        open_columns = tuple(columns_match[1].split(", ")) if columns_match else ()
        specs[path.stem] = Specification(
            f"{shared_sql}SELECT * FROM (\n{query_sql})", open_columns
        )
    return specs
