import pytest

from cabstand import cli
from cabstand.schemas import TRIPS
from tests.builders import to_csv_lines, jan, make_trip, write_files, write_table
from tests.comparison import assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize("job", [None, *cli.JOBS])
def test_every_command_prints_help(capsys, job):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"] if job else ["--help"])
    assert exc_info.value.code == 0 and "usage: cabstand" in capsys.readouterr().out


def test_batch_job_accepts_paths_and_date_range(tmp_path, capsys):
    lines = to_csv_lines([make_trip(), make_trip("2019-01-02 08:00:00")])
    source = write_files(tmp_path / "in", {"yellow_tripdata_2019-01.csv": lines})
    cli.main(
        [
            "update-vendor-items",
            "--source",
            source,
            "--store",
            f"{tmp_path}/out",
            "--start",
            "2019-01-02",
        ]
    )
    stdout = capsys.readouterr().out
    assert "1102" in stdout and "1101" not in stdout


def test_streaming_job_processes_all_available_files(spark, tmp_path):
    for name in "ab":
        write_table(tmp_path / "in" / f"{name}.parquet", [make_trip()], TRIPS)
    path_args = [
        "--source",
        f"{tmp_path}/in",
        "--progress",
        f"{tmp_path}/progress",
        "--store",
        f"{tmp_path}/out",
    ]
    cli.main(["follow-zone-activity", *path_args, "--files-per-batch", "1"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select("service_date", "count"),
        [(jan(1), 2)],
    )
