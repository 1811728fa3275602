"""Conditional column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 instead of null."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first matching condition, or null if none match."""
    return F.coalesce(*_build_label_columns(conditions))


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Emit one row per matching condition, containing its label."""
    return F.explode(F.array_compact(F.array(*_build_label_columns(conditions))))


def sql_text(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _build_label_columns(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.when(condition, label) for label, condition in conditions.items()]
