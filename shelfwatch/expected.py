"""Reference SQL for validating query results against DuckDB.

Each statement is a `.sql` file next to its query. A `-- uses: a, b` directive includes the
statements `a` and `b` as CTEs. With `-- uses: a as b, c`, `a` also replaces `b` within `c`.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SQL_DIR = Path(__file__).parent


@cache
def statement_files(*more_folders: Path) -> dict[str, Path]:
    """Map statement names to their SQL files in this package and in `more_folders`."""
    folders = (_SQL_DIR, *more_folders)
    return {path.stem: path for folder in folders for path in folder.rglob("*.sql")}


def load_expected_sql(name: str, *more_folders: Path) -> str:
    """Build self-contained SQL for `name` that reads from views named after the input tables."""
    files = statement_files(*more_folders)
    ctes: dict[str, str] = {}

    def add_cte(statement_name: str, alias: str) -> None:
        if alias in ctes:
            return
        sql = files[statement_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    tokens = dependency.split()
                    add_cte(tokens[0], tokens[-1])
        ctes[alias] = f"{alias} AS (\n{sql})"

    add_cte(name, "result")
    return "WITH " + ",\n".join(ctes.values()) + "\nSELECT * FROM result"
