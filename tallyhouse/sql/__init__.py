"""Reference implementations of the named queries in DuckDB SQL.

The statements are written for clarity, not for scale, and share no logic with the Spark jobs. The tests
compare each query's output with its reference SQL. Each statement is in the ``sql`` directory next to its
query and can use the common table expressions in ``definitions.sql``.
"""

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Return a query's SQL with the shared CTEs prepended, e.g. ``load_sql("plans.marts", "star_report")``."""
    shared_ctes = (
        resources.files(__name__)
        .joinpath("definitions.sql")
        .read_text(encoding="utf-8")
    )
    query_sql = (
        resources.files(f"tallyhouse.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{query_sql})"
