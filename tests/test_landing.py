"""Rows must round-trip through landing files unchanged."""

from datetime import date, datetime
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError

from revtide.plans.loading import load_landing_folder, load_table
from revtide.sources.billing import BillingSource
from revtide.sources.landing import FILE_FORMATS, write_landing_files
from revtide.sources.schemas import TABLES, MissingColumnError, get_schema_ddl
from revtide.storage.tables import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_raw_table,
    to_tuples,
)

# Synthetic text: every sequence of up to three characters that can break delimited file parsing.
SPECIAL_CHARS = [
    "",
    " ",
    '"',
    ",",
    "\\",
    "N",
    "\n",
    "\r",
    "\t",
    "\0",
    "#",
    "\ufeff",
    "\u2028",
    "🙂",
]
TEXTS = [
    None,
    "null",
    "x" * 50_000,
    *sorted({"".join(p) for p in product(SPECIAL_CHARS, repeat=3)}),
]


def round_trip(spark, tmp_path, table, file_format, rows):
    original = make_raw_table(table, rows)
    landing_dir = str(tmp_path / "landing")
    write_landing_files(
        spark.createDataFrame(original, get_schema_ddl(table)), file_format, landing_dir
    )
    loaded_df = load_table(
        Warehouse(spark, tmp_path / "warehouse"), table, file_format, landing_dir
    )
    assert sorted(to_tuples(loaded_df), key=repr) == sorted(
        to_tuples(original), key=repr
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_round_trip_preserves_edge_case_strings(spark, tmp_path, file_format):
    rows = [
        (customer_id, text, None, text, "") for customer_id, text in enumerate(TEXTS)
    ]
    round_trip(spark, tmp_path, "customers", file_format, rows + rows[:3])


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_round_trip_preserves_extreme_numbers_and_datetimes(
    spark, tmp_path, file_format
):
    rows = [
        (
            2**63 - 1,
            -(2**63),
            date(9999, 12, 31),
            1e-7,
            "x",
            datetime(2025, 3, 9, 2, 30, 0, 1),
        ),
        (
            2,
            None,
            date(1, 1, 1),
            123456789012.34,
            None,
            datetime(1969, 12, 31, 23, 59, 59, 999999),
        ),
        (3, 0, None, None, "", datetime(2024, 2, 29)),
    ]
    round_trip(spark, tmp_path, "invoices", file_format, rows)


def test_landing_load_is_idempotent(spark, messy_source, tmp_path):
    billing = BillingSource(spark, messy_source)
    landing_dir = str(tmp_path / "delivery")
    for table in TABLES:
        write_landing_files(billing.raw(table), "csv", f"{landing_dir}/{table}")
    for _ in range(2):
        profile_df = load_landing_folder(
            spark, landing_dir, str(tmp_path / "warehouse")
        )
    assert_matches_sql(profile_df, "source_profile", messy_source)


def test_invalid_csv_raises_and_leaves_table_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    header = "product_id,product_name,product_description\n"

    def load_csv_batch(batch_name, *file_contents):
        (tmp_path / batch_name).mkdir()
        for index, text in enumerate(file_contents):
            (tmp_path / batch_name / f"{index}.csv").write_text(text)
        return load_table(warehouse, "products", "csv", str(tmp_path / batch_name))

    load_csv_batch("good", header + '1,"",\n')
    missing_column_csv = "product_id,product_name\n1,a\n"
    with pytest.raises(MissingColumnError, match="product_description"):
        load_csv_batch("short", missing_column_csv)
    with pytest.raises((MissingColumnError, Py4JJavaError)):
        load_csv_batch("one_short", header + "2,b,c\n", missing_column_csv)
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        load_csv_batch("unparsable", header + "one,b,c\n")
    assert_rows_equal(warehouse.table("raw_csv/products").read(), [(1, "", None)])


def test_missing_json_column_raises_and_leaves_table_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    landing_dir = tmp_path / "delivery"
    landing_dir.mkdir()
    complete_record = (
        '{"product_id": 1, "product_name": "a", "product_description": null}\n'
    )
    (landing_dir / "1.json").write_text(complete_record + '{"product_id": 2}\n')
    load_table(warehouse, "products", "json", str(landing_dir))
    (landing_dir / "2.json").write_text(
        '{"product_id": 3, "product_description": "b"}\n'
    )
    with pytest.raises(MissingColumnError, match="product_name"):
        load_table(warehouse, "products", "json", str(landing_dir))
    assert_rows_equal(
        warehouse.table("raw_json/products").read(), [(1, "a", None), (2, None, None)]
    )
