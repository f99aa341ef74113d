"""DuckDB reference implementations of the queries, used to test them on small datasets.

Each query's ``.sql`` file sits next to its code and favours clarity over performance. This
package holds the shared SQL fragments; a ``$name`` placeholder inlines another file as a
subquery. Files read the run date from the ``run`` CTE and the catalog history from ``snapshots``.
To override either, a file defines its own CTE around the subquery.
"""

from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

from offerscore.queries.context import RUN_DATE

DEFAULT_CTES = f"""
WITH run AS (SELECT DATE '{RUN_DATE}' AS run_date),
snapshots AS (SELECT * FROM offer_snapshots)
"""


def names() -> set[str]:
    """Return the names of all SQL files, including both queries and shared fragments."""
    return set(_find_sql_files())


def build_statement(name: str) -> str:
    """Build a complete SQL statement that reads from views named after the source tables."""
    return f"{DEFAULT_CTES}SELECT * FROM {_render_subquery(name)}"


def _render_subquery(name: str) -> str:
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return f"(\n{template.substitute({ref: _render_subquery(ref) for ref in template.get_identifiers()})})"


@cache
def _find_sql_files() -> dict[str, Traversable]:
    subdirs = [
        entry for entry in files("offerscore.queries").iterdir() if entry.is_dir()
    ]
    sql_files = [
        file
        for subdir in subdirs
        for file in subdir.iterdir()
        if file.name.endswith(".sql")
    ]
    return {file.name.removesuffix(".sql"): file for file in sql_files}
