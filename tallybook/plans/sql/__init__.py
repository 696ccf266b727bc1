"""Independent DuckDB SQL reference implementations of the jobs, using views named after the input tables.

A SQL file can reference another as ``$name``, which expands to a parenthesized subquery.
"""

from importlib import resources
from string import Template


def list_query_names() -> list[str]:
    """Return the names of all queries, including those used only as subqueries."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def load_query(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained statement, recursively inlining referenced queries."""
    template = Template(
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            subquery_name: f"(\n{load_query(subquery_name)})"
            for subquery_name in template.get_identifiers()
        }
    )
