"""Column expressions for subscription end dates and termination reasons."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stop_date() -> Column:
    """Return ``cancel_date`` if set, even when it is later; otherwise ``end_date`` or null."""
    return F.coalesce("cancel_date", "end_date")


def is_not_ended_by(as_of: Column) -> Column:
    """Return whether the subscription's stop date is null or after ``as_of``."""
    return F.coalesce(stop_date() > as_of, F.lit(True))


def ended_by_plan_change() -> Column:
    """Return whether the subscription ended because of an upgrade or downgrade."""
    return F.expr("coalesce(status IN ('upgraded', 'downgraded'), false)")
