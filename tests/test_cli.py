"""Tests for the command-line interface."""

from datetime import date

import pytest

from casetide import cli, plans
from tests.support import assert_same_rows


def test_options_match_job_parameters():
    command = (
        "fixed_split_backtest --data-dir in --diseases 01 2 --train-end 2023-12-31"
    )
    options = cli.build_parser().parse_args(command.split())
    assert (options.data_dir, options.output_dir, options.diseases) == (
        "in",
        None,
        ["01", "2"],
    )
    assert (options.train_end, options.validation_end) == (
        date(2023, 12, 31),
        date(2024, 7, 31),
    )


@pytest.mark.parametrize("job", ["", *cli.JOBS])
def test_every_job_prints_help(capsys, job):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(f"{job} --help".split())
    assert exc_info.value.code == 0
    assert ("--data-dir" if job else "weekly_refresh") in capsys.readouterr().out


def test_prints_and_saves_result(spark, small_dir, output_dir, capsys):
    options = [
        "--data-dir",
        small_dir,
        "--as-of",
        "2024-10-01",
        "--save-to",
        output_dir,
    ]
    cli.main(["recent_history_forecast", *options])
    assert "weekly_incidence" in capsys.readouterr().out
    expected = plans.recent_history_forecast(spark, small_dir, as_of=date(2024, 10, 1))
    assert_same_rows(spark.read.parquet(output_dir), expected)
