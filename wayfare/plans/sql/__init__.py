"""Expected-result SQL (DuckDB dialect) stating what a query returns, one file per query.

Tables are views named as in the tables folder. Tests compare each query with
its SQL; a query whose result cannot be stated in plain SQL has no file.
"""

from importlib import resources


def expected_sql() -> dict[str, str]:
    folder = resources.files(__name__)
    return {
        item.name[: -len(".sql")]: item.read_text(encoding="utf-8")
        for item in folder.iterdir()
        if item.name.endswith(".sql")
    }
