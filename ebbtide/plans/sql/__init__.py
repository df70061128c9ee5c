"""Reference implementations of the queries in DuckDB SQL, used by tests to verify the results.

The statements favour readability over performance and share no logic with the Spark code.
They read the input tables as views; ``$name`` is a placeholder for the statement in ``name.sql``.
"""

from importlib.resources import files
from string import Template


def expand_subqueries(sql: str) -> str:
    """Replace each ``$name`` placeholder with the statement in ``name.sql`` as a subquery."""
    template = Template(sql)
    subqueries = {
        name: f"({render_statement(name)})" for name in template.get_identifiers()
    }
    return template.substitute(subqueries)


def render_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    return expand_subqueries(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
