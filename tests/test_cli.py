"""Tests for the CLI and its configuration."""

from __future__ import annotations

import tomllib
from dataclasses import replace
from pathlib import Path

import pytest

from rostersync import cli
from rostersync.plans import catalog
from rostersync.settings import EXAMPLE, SyncSettings
from tests.clinic import CLINIC_SITE
from tests.support import assert_same_rows, write_rows


@pytest.fixture
def run(spark, clinic_dir, tmp_path, output_dir):
    """Provide a function that runs a CLI command on the clinic dataset and returns its output table."""

    def run_command(*args):
        result_path = str(tmp_path / "result")
        cli.main(
            [
                *args,
                "--input",
                clinic_dir,
                "--output",
                output_dir,
                "--result",
                result_path,
            ]
        )
        return spark.read.parquet(result_path)

    return run_command


def test_every_job_appears_in_list_output_and_readme(capsys):
    cli.main(["list"])
    list_output = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert not [
        name
        for name in catalog.JOBS
        if f"  {name} " not in list_output or f"`{name}`" not in readme
    ]


def test_describe_prints_job_description_and_parameters(capsys):
    cli.main(["describe", "membership_forecast"])
    description = capsys.readouterr().out
    assert (
        description.startswith("Who will join or leave")
        and "--set days=90" in description
    )


def test_passes_run_date_and_site_config_to_job(run, tmp_path):
    config_path = tmp_path / "site.toml"
    config_path.write_text('realm = "clinic.test"\nunique_names = true')
    entries_df = run(
        "run", "user_entries", "--run-date", "2022-01-01", "--site", str(config_path)
    )
    expected = [
        ("3", "IvanovIP2@clinic.test"),
        ("4", "SmithJn@clinic.test"),
        ("8", "OrlovaAO2@clinic.test"),
    ]
    assert_same_rows(
        entries_df.where("attr = 'userprincipalname'").select("id", "val"), expected
    )


def test_set_option_overrides_job_parameters(run):
    counts_df = run(
        "run", "monthly_unit_staff", "--run-date", "2020-06-15", "--set", "months=2"
    )
    assert {str(row.month_end) for row in counts_df.collect()} == {
        "2020-04-30",
        "2020-05-31",
    }


def test_stream_processes_files_in_landing_directory(run, tmp_path):
    write_rows(
        tmp_path / "landing" / "employees" / "first.parquet",
        "employees",
        CLINIC_SITE["employees"][:3],
    )
    proposals_df = run(
        "stream",
        "new_accounts",
        "--run-date",
        "2020-06-15",
        "--landing",
        str(tmp_path / "landing"),
    )
    assert_same_rows(proposals_df.select("id", "san"), [("2", "IvanovIP2")])


def test_example_site_config_matches_defaults():
    site_config = tomllib.loads(
        (Path(__file__).parents[1] / "examples" / "site.toml").read_text()
    )
    assert SyncSettings(EXAMPLE.run_date, **site_config) == replace(
        EXAMPLE, archive_departments=["000000188"]
    )


def test_rejects_ou_outside_root():
    with pytest.raises(ValueError, match="user_ou must lie under root"):
        replace(EXAMPLE, root="DC=clinic,DC=test")
