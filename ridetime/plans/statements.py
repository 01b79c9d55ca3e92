"""Reference SQL for the queries, run in DuckDB over views named after the input tables.

A SQL file declares its dependencies on other files with a ``-- uses: a, b`` line.
"""

import re
from importlib.resources import files

_FOLDER = files(__package__) / "sql"


def list_statements() -> list[str]:
    """Return the sorted names of all SQL statements, including shared intermediate steps."""
    names = (entry.name for entry in _FOLDER.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SELECT with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
