"""Simple DuckDB reference implementations of the queries with exact results.

Tests compare each query with its reference SQL, which reads the data directory's tables by name.
A `-- uses:` line lists the views in `shared/` that a statement depends on; `name=file` aliases a view.
"""

from __future__ import annotations

import re
from pathlib import Path

from wearwatch.schema import SENSORS

SQL_DIR = Path(__file__).parent

_USES_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)
_SENSOR_COLUMNS = ", ".join(
    f"sensors[{index}] AS {name}" for index, name in enumerate(SENSORS, start=1)
)


def load_statement(name: str, sql_dir: Path = SQL_DIR) -> str:
    """Load `<name>.sql` as a self-contained statement, with its shared views included as CTEs."""
    views: dict[str, str] = {}

    def render_sql(path: Path) -> str:
        sql = path.read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                view, _, file_stem = dependency.partition("=")
                if view not in views:
                    candidates = (
                        base_dir / "shared" / f"{file_stem or view}.sql"
                        for base_dir in (sql_dir, SQL_DIR)
                    )
                    views[view] = render_sql(next(filter(Path.exists, candidates)))
        return _USES_PATTERN.sub("", sql).replace("{sensor_columns}", _SENSOR_COLUMNS)

    body = render_sql(sql_dir / f"{name}.sql")
    ctes = ",\n".join(
        f"{view} AS MATERIALIZED (\n{sql})" for view, sql in views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if views else body


def load_statements(sql_dir: Path = SQL_DIR) -> dict[str, str]:
    """Load all SQL statements in a directory, keyed by name."""
    return {
        path.stem: load_statement(path.stem, sql_dir)
        for path in sorted(sql_dir.glob("*.sql"))
    }
