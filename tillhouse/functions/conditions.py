"""Row predicates and helpers that list matching conditions by name."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Concatenate the names of the true conditions, in order. Null conditions are treated as false."""
    return F.concat_ws(
        LIST_SEPARATOR,
        *(F.when(condition, name) for name, condition in conditions.items()),
    )


def changed_columns(columns: Iterable[str], previous_struct: str) -> Column:
    """Concatenate the names of columns that differ from their field in `previous_struct` (null-safe comparison)."""
    return concat_true_condition_names(
        {name: F.expr(f"NOT ({name} <=> {previous_struct}.{name})") for name in columns}
    )


def null_safe_join_condition(
    join_keys: Iterable[str], left_alias: str, right_alias: str
) -> Column:
    """Build a null-safe equality join condition between two aliases."""
    return F.expr(
        " AND ".join(
            f"{left_alias}.`{key}` <=> {right_alias}.`{key}`" for key in join_keys
        )
    )


def date_literal(day: date) -> str:
    """Format a date as a SQL DATE literal."""
    return f"DATE'{day.isoformat()}'"


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate on a date column that can be pushed down to the Parquet scan."""
    literals = ", ".join(map(date_literal, dates))
    return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)
