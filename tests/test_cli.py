"""Tests for the command-line interface."""

import pytest

from revtide.cli import main
from revtide.jobs import discover_jobs
from revtide.storage.tables import Warehouse
from tests.small_firm import BILLING_ROWS, billing_rows_with
from tests.support import assert_rows_equal, write_source

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def firm(tmp_path):
    return write_source(tmp_path / "firm", **BILLING_ROWS)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_output(spark, firm, tmp_path):
    path_args = [
        "--source",
        firm,
        "--target",
        f"{tmp_path}/tables",
        "--output",
        f"{tmp_path}/out",
    ]
    period_args = ["--as-of", "2023-06-15", "--months", "2023-06-01", "2023-07-01"]
    assert main(["subscription_revenue_fact", *path_args, *period_args]) == 0
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_rows_equal(output_df, [(2, "2023-06-01", 2, 5, 1, 40.0, 40.0, 40.0)])


def test_job_reads_upstream_job_output(spark, tmp_path):
    duplicated_source = write_source(
        tmp_path / "twice",
        **billing_rows_with(subscriptions=BILLING_ROWS["subscriptions"]),
    )
    target_args = ["--target", f"{tmp_path}/tables"]
    main(["quarantine_billing_rows", "--source", duplicated_source, *target_args])
    source_args = ["--source", f"{tmp_path}/tables/clean", duplicated_source]
    main(["gross_mrr_mart", *source_args, *target_args, "--as-of", "2024-06-15"])
    mart_df = Warehouse(spark, target_args[1]).table("gross_mrr_mart").read()
    assert mart_df.groupBy().sum("gross_mrr").first()[0] == 1_290


def test_exit_code_reflects_quality_check_status(firm, messy_source, capsys):
    assert main(["source_freshness", "--source", firm]) == 1
    assert "overall status: error" in capsys.readouterr().out
    assert (
        main(
            ["source_freshness", "--source", messy_source, "--now", "2026-03-12T00:00"]
        )
        == 0
    )
    assert "overall status: warn" in capsys.readouterr().out


def test_target_is_required_for_jobs_that_write_tables(firm, capsys):
    with pytest.raises(SystemExit):
        main(["gross_mrr_mart", "--source", firm])
    assert "--target" in capsys.readouterr().err
