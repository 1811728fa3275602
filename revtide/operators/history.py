"""Slowly changing dimension (SCD) Type 2 history: record versions with validity periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.operators.ordered import with_lag_lead, with_running_total
from revtide.operators.skew import find_hot_keys


def build_scd2_history(
    snapshots: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build numbered SCD Type 2 versions from record snapshots timestamped by ``valid_from``.

    A version starts whenever a tracked column differs from the previous snapshot, and is valid
    until the next version starts. Snapshots with the same key and timestamp must be identical.
    """
    keys, order_by = [key], ["valid_from"]
    hot_keys = find_hot_keys(snapshots, keys)
    deduplicated = snapshots.select(key, "valid_from", *tracked_columns).distinct()
    states = deduplicated.select(
        key, "valid_from", F.struct(*tracked_columns).alias("state")
    )
    changes = (
        with_lag_lead(states, keys, order_by, {"before": ("state", -1)}, hot_keys)
        .filter("NOT (state <=> before)")
        .drop("before")
    )
    versions = with_running_total(
        changes, keys, order_by, F.lit(1), "version", hot_keys
    )
    return with_lag_lead(
        versions, keys, order_by, {"valid_to": ("valid_from", 1)}, hot_keys
    ).selectExpr(
        key,
        "CAST(version AS INT) AS version",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
