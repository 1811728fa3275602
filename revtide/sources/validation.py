"""Row-level validation of raw tables against their column constraints."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from revtide.sources.schemas import ACCEPTED_VALUES, get_non_nullable_columns


def has_missing_value(table: str) -> Column:
    """Return a predicate matching rows with a null in any required column."""
    return F.expr(
        " OR ".join(f"{name} IS NULL" for name in get_non_nullable_columns(table))
    )


def has_invalid_enum_value(table: str) -> Column:
    """Return a predicate matching rows with an enum value outside its accepted values."""
    is_invalid = F.lit(False)
    for name, accepted_values in ACCEPTED_VALUES.get(table, {}).items():
        is_invalid = is_invalid | ~F.col(name).isin(*accepted_values)
    return is_invalid


def get_rejection_rules(table: str) -> dict[str, Column]:
    """Return row-level rejection predicates keyed by reason, most severe first."""
    return {
        "missing_value": has_missing_value(table),
        "bad_value": has_invalid_enum_value(table),
    }
