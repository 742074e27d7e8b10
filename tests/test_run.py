"""Tests for the full pipeline run and the CLI commands that use its output directory."""

import json
import shutil
from unittest.mock import Mock

import pytest

from gigatlas import cli
from gigatlas.plans import panels, run, sql
from gigatlas.sources.clean_table import read_clean_table
from gigatlas.sources.exports import read_csv
from tests.support import assert_same_rows, collect_by_key


@pytest.fixture(scope="module")
def out(spark, data_dir, tmp_path_factory):
    """Output directory of a full run, seeded with a stale file from an interrupted run."""
    out_dir = tmp_path_factory.mktemp("run")
    (out_dir / "country_rates").mkdir()
    (out_dir / "country_rates" / "part-stale.csv").write_text("country\nStale\n")
    args = ["--data", data_dir, "--out", str(out_dir), "--horizon", "9"]
    assert cli.execute(spark, ["analyse", *args]) == 0
    return out_dir


def read_export(spark, path):
    return spark.read.csv(
        str(path), header=True, inferSchema=True, multiLine=True, escape='"'
    )


def assert_export_matches(spark, path, expected):
    schema = spark.createDataFrame(expected.slice(0, 0)).schema
    assert_same_rows(read_csv(spark, str(path), schema), expected)


def test_panel_with_missing_result_is_reported_and_stale_output_cleared(
    spark, out, tmp_path
):
    shutil.copytree(out / "cleaning_audit", tmp_path / "cleaning_audit")
    (tmp_path / "panels" / "momentum").mkdir(parents=True)
    (tmp_path / "panels" / "momentum" / "part-old.json").write_text(
        '{"category": "Stale"}'
    )
    assert {
        row.panel for row in panels.export_panels(spark, str(tmp_path)).collect()
    } == {"audit"}
    assert spark.read.text(str(tmp_path / "panels" / "momentum")).isEmpty()
    missing = collect_by_key(
        spark.read.json(str(tmp_path / "panels" / "missing")), "panel"
    )
    assert set(missing) == set(panels.PANELS) - {"audit"}


def test_detected_and_configured_calendars_produce_same_flags(
    spark, data_dir, expected, tmp_path
):
    args = ["--data", data_dir, "--out", str(tmp_path), "--outage-day", "2024-03-01"]
    assert cli.execute(spark, ["job", "detect_collection_window", *args]) == 0
    args += ["--calendar", str(tmp_path / "collection_window")]
    assert cli.execute(spark, ["job", "exclusion_flags", *args]) == 0
    assert_export_matches(
        spark, tmp_path / "exclusion_flags", expected["exclusion_flags"]
    )


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run.full_analysis_run(
            spark, str(tmp_path / "nothing"), out_dir=str(tmp_path / "out")
        )
    assert list(tmp_path.iterdir()) == []


def test_failed_step_is_not_retried_and_leaves_empty_manifest(
    spark, small_data_dir, tmp_path, monkeypatch
):
    failing_builder = Mock(side_effect=RuntimeError("stopped midway"))
    monkeypatch.setitem(run.RESULT_BUILDERS, "sightings", failing_builder)
    with pytest.raises(RuntimeError, match="stopped midway"):
        run.full_analysis_run(spark, small_data_dir, out_dir=str(tmp_path))
    failing_builder.assert_called_once()
    assert read_export(spark, tmp_path / "manifest").isEmpty()


def test_recommend_command_uses_stored_index(spark, out, capsys):
    assert (
        cli.execute(
            spark, ["recommend", "emblem designer", "-k", "3", "--out", str(out)]
        )
        == 0
    )
    assert capsys.readouterr().out.lower().count("emblem designer") == 3
    assert (
        cli.execute(spark, ["recommend", "emblem", "-k", "99", "--out", str(out)]) == 2
    )


def test_job_command_accepts_custom_calendar(spark, small_data_dir, tmp_path):
    args = [
        "--data",
        small_data_dir,
        "--out",
        str(tmp_path),
        "--outage-day",
        "2024-03-01",
    ]
    assert cli.execute(spark, ["job", "exclusion_flags", *args]) == 0
    flags = collect_by_key(read_export(spark, tmp_path / "exclusion_flags"), "flag")
    assert flags["backfill"]["n_rows"] == 0 < flags["outage"]["n_rows"]
