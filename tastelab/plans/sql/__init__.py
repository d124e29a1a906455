"""Reference implementations of the queries in plain DuckDB SQL, used by the tests and not designed to scale.

``NAME.sql`` implements the query ``NAME``. It may reference the CTEs in ``_shared.sql``, which must be
separated by blank lines and listed after the CTEs they depend on.
"""

import re
from importlib.resources import files


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in filenames
        if name.endswith(".sql") and name[0] != "_"
    )


def get_equivalent_sql(name: str) -> str:
    """Return the query's SQL with the shared CTEs it needs. It reads from views named after the input tables."""
    shared_sql, query_sql = (
        files(__name__).joinpath(f"{stem}.sql").read_text("utf-8")
        for stem in ("_shared", name)
    )
    required_ctes: list[str] = []
    for cte in reversed(shared_sql.strip().split("\n\n")):
        if re.search(
            rf"(FROM|JOIN|,)\s+{cte.split()[0]}\b",
            " ".join([query_sql, *required_ctes]),
        ):
            required_ctes.insert(0, cte)
    return (
        "WITH " + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{query_sql})"
        if required_ctes
        else query_sql
    )
