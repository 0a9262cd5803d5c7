import pytest

from pacewright.cli import build_parser, main
from pacewright.plans.registry import get_all_jobs
from tests.comparison import assert_same_rows, collect_rows, run_reference_sql


def test_help_lists_every_job():
    assert set(get_all_jobs()) <= set(build_parser().format_help().split())


def test_job_runs_with_cli_options(spark, sample_dir, folder, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--tick",
        "20241103150000",
        "--state-dir",
        folder.path,
        "--output",
        output_path,
    ]
    main(["pid_update", sample_dir, *options])
    expected = [
        row
        for row in run_reference_sql(sample_dir, "pid_steps")
        if row["ts"] == "20241103150000"
    ]
    assert_same_rows(collect_rows(spark.read.parquet(output_path)), expected)
    assert "ts=20241103150000" in (folder / "pid_state").names()


@pytest.mark.usefixtures("spark")
def test_unknown_table_is_rejected(sample_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["catalog_arms", sample_dir, "--table", "catalogue", sample_dir])
    assert "no input table is called catalogue" in capsys.readouterr().err


def test_tick_is_required(sample_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["pid_update", sample_dir])
    assert "required: --tick" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_invalid_argument_exits_with_error_message(sample_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["pid_update", sample_dir, "--tick", "yesterday"])
    assert "malformed stamp 'yesterday'" in capsys.readouterr().err
