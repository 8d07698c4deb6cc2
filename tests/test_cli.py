import uuid

import pytest

from fleetmotion.cli import main
from tests.awkward import csv_text, make_recording
from tests.support import write_files


@pytest.fixture
def cli(spark, capsys):
    """Return a function that runs a CLI command and parses the printed table into rows."""

    def run(*args: object) -> list[list[str]]:
        main([str(arg) for arg in args])
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [[cell.strip() for cell in line.split("|")[1:-1]] for line in lines[1:]]

    return run


@pytest.fixture
def landing(tmp_path):
    return write_files(
        tmp_path / "landing", {"soft_stop_1.csv": csv_text(make_recording(1, 0, 60))}
    )


def test_report_and_sql(cli, landing):
    assert [row[:3] for row in cli("report", landing)] == [
        [section, axis, "soft_stop"] for section in ("mean", "peak") for axis in "xyz"
    ]
    assert cli("sql", landing, "SELECT count(*) FROM sensor_jerk") == [["60"]]


def test_report_prints_peaks_regardless_of_series_count(cli, tmp_path):
    rows = [row | {"label": str(n)} for n, row in enumerate(make_recording(1, 0, 700))]
    folder = write_files(tmp_path, {"stop_1.csv": csv_text(rows)})
    assert [row[0] for row in cli("report", folder)] == ["mean"] * 2_100 + ["peak"] * 3
    assert len(cli("report", folder, "--rows", 5)) == 5


def test_stream_to_database_then_count_and_reset(cli, landing, tmp_path):
    args_file = tmp_path / "fleet.args"
    url = f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true"
    args_file.write_text(f"--state {tmp_path}/state  # progress\n--jdbc-url '{url}'\n")
    assert cli("stream", landing, "--drain", f"@{args_file}")[0][0] == "3"
    driver_args = ["--jdbc-driver", "org.apache.derby.jdbc.EmbeddedDriver"]
    assert cli("count", f"@{args_file}", *driver_args)[0][0] == "3"
    assert cli("reset", f"@{args_file}") == [["0"] * 5]
    assert cli("obsolete", tmp_path / "state") == []


def test_export_then_explore(cli, spark, landing, tmp_path):
    manifest = spark.sql(
        "SELECT 'soft_stop_1.csv' AS file_name, 'gentle' AS event_type"
    )
    manifest.write.parquet(str(tmp_path / "manifest"))
    cli("export", landing, tmp_path / "manifest", tmp_path / "export")
    first_second = ["--start", "1970-01-01", "--end", "1970-01-01T00:00:01"]
    rows = cli("explore", tmp_path / "export", *first_second)
    assert [row[2] for row in rows if row[0] == "slice"] == ["gentle"] * 21 * 3


def test_run_plan_by_name(cli, data_dirs):
    assert len(cli("run", "preview_readings", data_dirs["sf0.001"])) == 10
