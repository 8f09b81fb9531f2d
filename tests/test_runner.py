"""Tests for running jobs by name from Python and from the command line."""

from datetime import date
from pathlib import Path

import pytest

from tabulary import cli, runner
from tabulary.jobs import JOBS, Job
from tests.compare import read_report


def works(spark, data_dir):
    return spark.range(3)


def breaks(spark, data_dir, warehouse):
    raise OSError("no such source")


def command(name, inputs, warehouse, *extra_args):
    path_args = ["--data", inputs.write(), "--warehouse", warehouse.root]
    return cli.main(
        [name, *extra_args, *path_args, "--run-date", str(warehouse.run_date)]
    )


def test_list_prints_each_job_once_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len({line.split()[0] for line in lines}) == len(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_unknown_job_names_are_rejected_before_any_job_runs(inputs, warehouse, capsys):
    with pytest.raises(SystemExit):
        command("run", inputs, warehouse, "ppi_refresh", "nonesuch")
    assert "nonesuch" in capsys.readouterr().err
    assert not Path(warehouse.root).exists()


def test_dry_run_of_all_jobs_skips_paused_jobs_and_writes_nothing(
    inputs, warehouse, capsys
):
    assert command("run", inputs, warehouse, "--dry-run") == 0
    job_names = [line.split()[-1] for line in capsys.readouterr().out.splitlines()]
    assert job_names[:6] == list(runner.OPEN_DATA_JOBS)
    assert "trade_by_commodity" in job_names and "property_publish" not in job_names
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize("keep_going, last", [(False, "not_run"), (True, "ok")])
def test_failure_skips_remaining_jobs_unless_keep_going(warehouse, keep_going, last):
    jobs = [Job(works, changed="id > 0"), Job(breaks), Job(works)]
    outcomes = runner.run_jobs(jobs, "unused", warehouse, keep_going)
    assert outcomes[0] == ("works", 1, "ok", 3, 2)
    assert [outcome.status for outcome in outcomes] == ["ok", "failed", last]


def test_cli_options_are_passed_to_jobs_that_accept_them(inputs, warehouse):
    inputs.file("manifest", "m.tsv", b"source1\tsource2\tdestination\nNA\tppi.csv\traw")
    inputs.file("landed", "ppi.csv", b"same")
    inputs.file("mirror", "raw/ppi.csv", b"same")
    options = ["--held-files", "--force", "--max-shrink-percent", "50"]
    assert command("run", inputs, warehouse, "mirror_sync", *options) == 0
    assert Path(warehouse.root, "mirror/1/raw/ppi.csv").read_bytes() == b"same"


def test_exit_code_distinguishes_failed_jobs_from_failed_offices(
    inputs, warehouse, capsys
):
    inputs.file("population_history", "empty.xlsx")
    assert command("run", inputs, warehouse, "inbox_catalog") == 0
    assert read_report(warehouse, "inbox_catalog", "name") == [("empty.xlsx",)]
    assert (
        command("run", inputs, warehouse, "population_by_state")
        == cli.EXIT_OFFICES_FAILED
    )
    (inputs.folder / "bed_feed.parquet" / "torn.parquet").write_bytes(b"made-up damage")
    assert command("run", inputs, warehouse, "bed_admissions") == cli.EXIT_JOB_FAILED
    assert capsys.readouterr().out.split()[-2:] == ["bed_admissions", "failed"]


def test_export_writes_snapshots_without_publishing(spark, inputs, warehouse):
    inputs.tab("literacy", "Year|Age group", "2020|15\N{MINUS SIGN}24")
    assert (
        command("export", inputs, warehouse, "literacy_rates", "sheet_safe_export") == 0
    )
    snapshot_df = spark.read.csv(
        f"{warehouse.root}/snapshots/csv/literacy_rates", header=True
    )
    assert snapshot_df.select("age_group", "run_date").collect() == [
        ("15-24", date(2025, 7, 1))
    ]
    assert [path.name for path in Path(warehouse.root).iterdir()] == ["snapshots"]
