"""Tests for parsing CLI options into job arguments."""

import re
from datetime import date
from pathlib import Path

import pytest

from tests.compare import collect_sorted
from tests.warehouses import STORES, make_receipt
from tillroll import Period, cli
from tillroll.operators.replicates import ReplicateDesign
from tillroll.plans.stores.panel import Scope


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda job: spark)


def parse_job_settings(command: str) -> dict:
    options = cli.build_parser().parse_args(command.split())
    return cli.job_settings(cli.JOBS[options.job], options)


def test_jobs_use_defaults_when_no_options_are_given():
    parser = cli.build_parser()
    for name, job in cli.JOBS.items():
        assert cli.job_settings(job, parser.parse_args([name])) == (
            job.__kwdefaults__ or {}
        )
    assert "weekly_category_sales" in parser.format_help()


def test_docs_list_all_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == set(cli.JOBS)


def test_options_override_individual_fields_of_nested_settings():
    settings = parse_job_settings(
        "store_aa_study --period 2020-03-02..2020-03-29 --area 50 --weeks 4 "
        "--seed 1 --sizes 2 3 --methods nearest"
    )
    assert settings["scope"] == Scope(
        Period.through("2020-03-02", "2020-03-29"), "D", 50, 4
    )
    assert settings["design"] == ReplicateDesign(1, 1000, [2, 3], ["nearest"])


def test_parses_dates_and_boolean_flags():
    settings = parse_job_settings(
        "receipts_latest_upsert --cutoffs 2020-01-02 --no-catch-up"
    )
    assert (settings["cutoffs"], settings["catch_up"]) == ([date(2020, 1, 2)], False)


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ("--methods best", "unknown method 'best'"),
        ("--period 2020-03-02", "invalid period"),
        ("--table shops site_shops", "unknown table 'shops'"),
    ],
)
def test_invalid_options_fail_before_job_runs(capsys, options, complaint):
    with pytest.raises(SystemExit):
        cli.main(["store_aa_study", *options.split()])
    assert complaint in capsys.readouterr().err


def test_output_option_writes_result_to_parquet(spark, warehouse, tmp_path, capsys):
    folder = warehouse(
        stores=STORES, receipts=[make_receipt(1, "2019-01-01", 1, "A", 5)]
    )
    output = str(tmp_path / "ranking")
    cli.main(
        f"customer_store_ranking --folder {folder} --store-format S --output {output}".split()
    )
    assert collect_sorted(spark.read.parquet(output)) == [("A", 1, 1, 1)]
    assert "store_rank" in capsys.readouterr().out
