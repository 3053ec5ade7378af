import pytest

from fitloom import __main__ as command_line
from fitloom.catalog import get_all_jobs


def parse_job_arguments(command):
    args = command_line.build_arg_parser().parse_args(command.split())
    return command_line.get_job_kwargs(get_all_jobs()[args.job], args)


def test_save_option_writes_result_to_parquet(spark, tiny, out_dir, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main(
        [
            "take_row_range",
            "--data-dir",
            tiny,
            "--offset",
            "5",
            "--count",
            "3",
            "--save",
            out_dir,
        ]
    )
    assert sorted(row.row_no for row in spark.read.parquet(out_dir).collect()) == [
        5,
        6,
        7,
    ]
