"""Roll up a report's statuses into one overall status for a scheduler."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Report statuses, from least to most severe.
STATUSES_BY_SEVERITY = (
    "exempt",
    "pass",
    "passed",
    "warn",
    "skipped",
    "fail",
    "failed",
    "error",
)


def get_overall_status(report: DataFrame) -> str:
    """Return the worst ``status`` in a quality, freshness or build report, or 'pass' if empty."""
    statuses = report.agg(F.collect_set("status")).first()[0]
    return max(statuses, key=STATUSES_BY_SEVERITY.index, default="pass")


def is_failure(status: str) -> bool:
    """Return whether a status is more severe than a warning."""
    return STATUSES_BY_SEVERITY.index(status) > STATUSES_BY_SEVERITY.index("warn")
