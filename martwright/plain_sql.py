"""Reference implementations of each job's output in plain SQL for DuckDB.

The statements live in each package's `sql` folder, one file per result. They are written for
clarity rather than scale, and the tests compare the Spark jobs against them. A statement can
reference another by name.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_query(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """Build a single query for the named statement, with its dependencies inlined as CTEs."""
    files = find_statement_files(extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(statement_name: str) -> None:
        sql = files[statement_name].read_text(encoding="utf-8")
        for dependency in _TABLE_NAME_PATTERN.findall(sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[statement_name] = f"{statement_name} AS (\n{sql})"

    add_cte(name)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"


def find_statement_files(extra_folders: Iterable[Path] = ()) -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    folders = [*Path(__file__).parent.glob("*/sql"), *extra_folders]
    return {path.stem: path for folder in folders for path in folder.glob("*.sql")}
