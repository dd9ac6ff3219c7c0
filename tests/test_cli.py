"""Tests for the command-line interface."""

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs import JOBS, expected_sql
from tests.support import assert_matches_sql


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_persists_tables_to_store_and_writes_output(spark, awkward, tmp_path):
    main(
        [
            "run",
            "upsert_accounts",
            awkward,
            "--store",
            str(tmp_path / "store"),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert (tmp_path / "store/accounts/commits").exists()
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        expected_sql(JOBS["upsert_accounts"]),
        awkward,
    )


def test_run_forwards_job_parameters(spark, awkward, tmp_path):
    main(
        [
            "run",
            "lines_shipped",
            awkward,
            "--set",
            "end=1997-01-02",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    sql = expected_sql(JOBS["lines_shipped"]).replace("1997-04-01", "1997-01-02")
    assert_matches_sql(spark.read.parquet(str(tmp_path / "result")), sql, awkward)


def test_describe_shows_defaults(capsys):
    main(["describe", "account_sessions"])
    assert "--set 'gap=0:30:00'" in capsys.readouterr().out


@pytest.mark.parametrize(
    "option", [("--store", "anywhere"), ("--set", "month=3"), ("--set", "year=last")]
)
def test_run_rejects_invalid_job_options(awkward, option):
    with pytest.raises(SystemExit):
        main(["run", "revenue_by_region", awkward, *option])
