"""Independent DuckDB SQL reference implementations of the queries, run against an archive's tables.

Tests compare each query with the SQL file of the same name. In a file, `{{ other }}` expands to `other.sql`
as a subquery, and `{{ facts }}` and `{{ as_of }}` expand to the arguments of `statement`. An include can
override those arguments, as in `{{ customer_360 facts=orders_backfill as_of=2026-03-15 }}`.
"""

import re
from importlib.resources import files

_STORED_FACTS = "fact_history"


def statement(name: str, facts: str = _STORED_FACTS, as_of: str = "2026-03-01") -> str:
    """Render the SQL template `name` as a single self-contained SELECT."""

    def expand(placeholder: re.Match) -> str:
        include_name, *overrides = placeholder[1].split()
        if include_name == "as_of":
            return f"DATE '{as_of}'"
        if include_name == "facts":
            return (
                facts
                if facts == _STORED_FACTS
                else f"({statement(facts, as_of=as_of)})"
            )
        arguments = {"facts": facts, "as_of": as_of} | dict(
            override.split("=") for override in overrides
        )
        return f"({statement(include_name, **arguments)})"

    return re.sub(
        r"\{\{(.+?)\}\}",
        expand,
        (files(__name__) / f"{name}.sql").read_text(encoding="utf-8"),
    )
