"""Reference SQL definitions: short, independent queries that specify each report's expected output."""

from __future__ import annotations

from functools import cache
from importlib import resources
from string import Template


@cache
def _load_sql_files() -> dict[str, str]:
    subdirs = (
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    )
    sql_files = (
        file
        for subdir in subdirs
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def has_definition(name: str) -> bool:
    return name in _load_sql_files()


def get_sql_definition(name: str) -> str:
    """Return the named DuckDB query, expanding each `${other}` placeholder to `other.sql` as a subquery.

    The query expects views named after the input tables.
    """
    template = Template(_load_sql_files()[name])
    return template.safe_substitute(
        {ref: f"(\n{get_sql_definition(ref)})" for ref in template.get_identifiers()}
    )
