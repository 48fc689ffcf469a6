"""End-to-end CLI tests, from raw CSV files to a forecast."""

import pytest

from spindlecast.cli import main
from tests.support import HEADER, read_csv_parts, write_files


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    """Write three daily files and a training table for 200 drives; half fail on the last day."""
    folder = tmp_path_factory.mktemp("cli")
    files = {}
    for day in (1, 2, 3):
        lines = files[f"days/2023-01-0{day}.csv"] = [f"{HEADER},smart_197_raw"]
        for drive in range(200):
            failure, pending_sectors = (
                (int(day == 3), 500 + drive) if drive % 2 else (0, 0)
            )
            lines.append(
                f"2023-01-0{day},{drive:04d},HD1,4e12,{failure},{pending_sectors}"
            )
    files["template.csv"] = ["ticket,hard_live_cost", *(f"t{i},0" for i in range(201))]
    write_files(folder, files)
    main(["preprocess", f"{folder}/days", f"{folder}/training"])
    return folder


def test_fit_then_predict(work, capsys):
    main(["fit", f"{work}/training", f"{work}/model", "--time-limit", "0"])
    assert "median_tree" in capsys.readouterr().out
    scoring_path = f"{work}/days/2023-01-02.csv"
    main(["predict", scoring_path, f"{work}/model", f"{work}/out", "--labels", "en"])
    assert read_csv_parts(work / "out/predictions")[1] == {
        "serial_number": "0001",
        "model": "HD1",
        "capacity_bytes": "4000000000000",
        "predicted_days_to_failure": "2.0",
    }
    (forecast_row,) = read_csv_parts(work / "out/forecast")
    assert (forecast_row["time_interval"], forecast_row["disk_count"]) == (
        "0-3 months",
        "100",
    )


def test_template_without_row_ids_is_filled_in_file_order(work):
    names = ("training", "days/2023-01-02.csv", "template.csv", "filled")
    paths = [f"{work}/{name}" for name in names]
    main(["ensemble", *paths, "--time-limit", "0"])
    filled_rows = read_csv_parts(work / "filled")
    assert list(filled_rows[0]) == ["ticket", "hard_live_cost"]
    assert [row["ticket"] for row in filled_rows] == [f"t{i}" for i in range(201)]
    assert [bool(row["hard_live_cost"]) for row in filled_rows] == [True] * 200 + [
        False
    ]


def test_statistics(work, capsys):
    main(["statistics", f"{work}/days", f"{work}/spells"])
    assert "|HD1|2.0|" in capsys.readouterr().out.replace(" ", "")


def test_long_audit_report_is_not_truncated(spark, tmp_path):
    folder = write_files(tmp_path / "in", {f"{i}.txt": ["x"] for i in range(230)})
    main(["audit", folder, "--report", f"{tmp_path}/report"])
    assert len(read_csv_parts(tmp_path / "report")) == 230


def test_resume(work):
    folder = write_files(
        work / "later", {"2023-01-04.csv": ["serial_number,failure", "0000,0"]}
    )
    main(["resume", folder, f"{work}/training", f"{work}/resumed"])
    rows = {row["serial_number"]: row for row in read_csv_parts(work / "resumed")}
    assert [rows[f"000{drive}"]["hard_live_cost"] for drive in range(3)] == [
        "2003",
        "2",
        "3",
    ]
    assert rows["0000"]["smart_197_raw"] == "0"


def test_fit_predict_requires_day_argument(capsys):
    with pytest.raises(SystemExit):
        main(["fit-predict", "training.csv"])
    assert "required: day" in capsys.readouterr().err
