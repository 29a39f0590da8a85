"""Tests for listing and running warehouse jobs from the command line."""

from tablecraft.jobs import checks_sql
from tablecraft.jobs.__main__ import discover_jobs, main
from tests.helpers import assert_matches_sql, data_dir
from tests.test_jobs_against_sql import JOBS_WITH_SQL


def test_cli_lists_all_jobs_with_descriptions(capsys):
    main([])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        {job.__name__ for job in JOBS_WITH_SQL}
        < listed_jobs.keys()
        == discover_jobs().keys()
    )
    assert "usage_loads" not in listed_jobs and "usage_project" not in listed_jobs


def test_cli_writes_job_output_and_logs_suite_status(spark, tmp_path, caplog):
    output_path = str(tmp_path / "verdicts")
    main(["check_suite_run", data_dir("sf0.001"), "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path),
        checks_sql.USAGE_TEST_RESULTS,
        data_dir("sf0.001"),
    )
    assert "the suite failed" in caplog.messages
