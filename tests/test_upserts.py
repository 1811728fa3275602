"""Tests that upserts shuffle and write each row once, and return the same changes on replay."""

from revtide.storage.tables import RANGE_BYTES_SETTING, Warehouse
from revtide.streaming.runner import upsert_latest, upsert_with_changes
from tests.support import assert_rows_equal, make_df, create_isolated_session
from tests.usage import measured

VERSION_SCHEMA = "id bigint, loaded_at bigint"


def test_large_batch_is_shuffled_and_written_once(spark, tmp_path):
    session = create_isolated_session(spark, {RANGE_BYTES_SETTING: "50000"})
    table = Warehouse(session, tmp_path).keyed_table("t", "id", VERSION_SCHEMA)
    with measured(session) as usage:
        upsert_latest(table, session.range(20_000).selectExpr("id", "id AS loaded_at"))
    assert 20_000 <= usage.shuffled_rows < 21_000
    assert len(list((tmp_path / "t").iterdir())) == 1
    assert table.read().count() == 20_000 and len(table.read().inputFiles()) > 3


def test_upsert_returns_only_changes_from_current_batch(skewed_spark, tmp_path):
    def upsert_batch(batch_id, *rows):
        warehouse = Warehouse(skewed_spark, tmp_path)
        table = warehouse.keyed_table(
            "t", "id", f"{VERSION_SCHEMA}, occurrences bigint"
        )
        return upsert_with_changes(
            table, make_df(skewed_spark, VERSION_SCHEMA, rows), batch_id
        )

    assert_rows_equal(
        upsert_batch(0, *[(1, 5)] * 9, (1, 4), (2, 5)), [(1, 5, 1), (2, 5, 1)]
    )
    for _ in range(2):
        assert_rows_equal(
            upsert_batch(1, (1, 6), (2, 5), (2, 4)), [(1, 5, -1), (1, 6, 1)]
        )
    assert_rows_equal(upsert_batch(2), [])
    assert_rows_equal(upsert_batch(3, (1, 5), (3, 1)), [(3, 1, 1)])
