"""End-to-end CLI tests, run against a copy of the example site."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from tests.support.comparing import sorted_rows
from wharfline import cli

_EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.fixture(scope="module")
def command(spark, tmp_path_factory):
    """Ingest the example site, add a pending file, and return a function that runs a job and reads its output."""
    work_dir = tmp_path_factory.mktemp("cli")
    shutil.copytree(_EXAMPLES_DIR / "site", work_dir / "site")

    def run_cli(*args: str):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        cli.main(
            [
                f"--warehouse={work_dir}/tables",
                f"--root={work_dir}/site",
                f"--output={output_path}",
                *args,
            ]
        )
        return spark.read.parquet(output_path)

    run_cli("setup", "--config", str(_EXAMPLES_DIR / "feeds.csv"))
    run_cli("ingest", "--run-id", "first")
    (work_dir / "site/landing/sales/sales-thursday.txt").write_text(
        "receipt;item\n1004\n"
    )
    return run_cli


def test_example_site_loads_and_can_be_queried(command):
    assert sorted_rows(
        command("report", "last-run").select("run_id", "source_file", "status")
    ) == [
        ("first", "prices-march.jsonl", "SUCCESS"),
        ("first", "sales-monday.txt", "SUCCESS"),
        ("first", "sales-tuesday.txt", "SUCCESS"),
        ("first", "sales-wednesday.txt", "FAILED"),
    ]
    assert sorted_rows(command("report", "targets")) == [
        ("lake.shop.prices", True, 2),
        ("lake.shop.sales", True, 3),
    ]
    revenue_df = command(
        "sql",
        "SELECT sum(quantity * price) FROM lake__shop.sales JOIN lake__shop.prices USING (item)",
    )
    assert sorted_rows(revenue_df) == [(31,)]


@pytest.mark.parametrize("name", cli.REPORTS)
def test_every_report_runs_on_example_site(command, name):
    empty_reports = "conflicts unlistable unclaimed json-schemas header-drift outages missing anomalies moves".split()
    assert command("report", name).isEmpty() == (name in empty_reports)


@pytest.mark.parametrize(
    ("job", "files"), [("dry-run", 1), ("reload", 0), ("finish-moves", 0)]
)
def test_only_dry_run_picks_up_pending_file(command, job, files):
    assert command(job).count() == files


def test_table_can_be_rolled_back_restored_purged_and_compacted(command):
    for job in ("roll-back", "restore", "purge", "compact"):
        assert not command(job, "lake.shop.sales").isEmpty()
    assert sorted_rows(command("reconcile", "lake.shop.sales").select("verdict")) == [
        ("OK",),
        ("OK",),
    ]
    assert command("show", "lake.shop.sales").count() == 3


def test_setup_fails_on_invalid_config_file(command, tmp_path, capsys):
    (tmp_path / "feeds.csv").write_text(
        (_EXAMPLES_DIR / "feeds.csv").read_text().replace("append", "merge")
    )
    with pytest.raises(SystemExit, match="rejected"):
        command("setup", "--config", str(tmp_path / "feeds.csv"))
    assert "MERGE" in capsys.readouterr().out


def test_ingest_before_setup_reports_missing_config_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="control.feed_config does not exist"):
        cli.main(["--warehouse", str(tmp_path), "ingest"])
