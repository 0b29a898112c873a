"""Reference implementations of the reports in DuckDB SQL over the operational tables.

The statements live in the ``sql`` folders next to the Spark code. They favour clarity over
performance, and the tests compare their results with Spark's. A statement declares its
dependencies in a ``-- uses: a, b`` line and queries them as CTEs. All assume the default policy.
"""

from collections.abc import Sequence
from pathlib import Path

SQL_FOLDERS = (
    Path(__file__).parent / "plans" / "sql",
    Path(__file__).parent / "jobs" / "sql",
)
_DEPENDENCY_PREFIX = "-- uses:"


def load_statement(name: str, folders: Sequence[Path] = SQL_FOLDERS) -> str:
    """Return the named statement as an executable query, with its dependencies as CTEs."""
    sql_files = {file.stem: file for folder in folders for file in folder.glob("*.sql")}
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                    collect_ctes(dependency.strip())
        ctes.setdefault(cte_name, sql)

    collect_ctes(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
