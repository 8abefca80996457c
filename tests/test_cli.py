import pytest

from tillroll import StoredTable
from tillroll.cli import main
from tillroll.registry import JOBS


def run_cli(job, *arguments):
    main(["run", job, *map(str, arguments)])


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(JOBS)
    assert all(line.endswith(".") for line in lines[1::2])


def test_streaming_job_writes_tables_to_output_folder(spark, messy, tmp_path):
    run_cli(
        "stream_daily_revenue",
        "--input",
        messy,
        "--output",
        tmp_path,
        "--files-per-batch",
        1,
    )
    assert not StoredTable(spark, tmp_path / "daily_revenue").read().isEmpty()


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["stream_genre_pairs", "--from-namespace", "store"], "needs --input"),
    ],
)
@pytest.mark.usefixtures("spark")
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit) as exc_info:
        run_cli(*arguments)
    assert exc_info.value.code != 0
    assert message in capsys.readouterr().err
