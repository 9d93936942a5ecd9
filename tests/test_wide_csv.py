"""Tests for writing CSV reports with an arbitrary number of columns."""

import csv
from pathlib import Path

import pytest

from trialmill.plans.behavior_qc import write_exclusion_matrix, write_sheet
from trialmill.scale import lookups
from trialmill.sinks import wide_csv
from trialmill.sinks.outputs import Output


def read_csv_parts(directory) -> list[list[list[str]]]:
    return [
        list(csv.reader(part.open(newline="")))
        for part in sorted(Path(directory).glob("*.csv"))
    ]


def test_writes_sheet_with_twenty_thousand_columns(spark, tmp_path):
    scores_df = spark.range(20_000).selectExpr(
        "concat('s', id % 7) AS worker_id",
        "'stroop' AS task",
        "string(id) AS metric",
        "id / 4 AS value",
    )
    with Output(spark, tmp_path).publish() as version:
        write_sheet(version, "sheet", scores_df)
    ((header, mean_row, stddev_row, *subject_rows),) = read_csv_parts(
        version.path("sheet")
    )
    metrics = sorted(range(20_000), key=str)
    assert header == ["row_order", "row_label", *(f"stroop_{n}" for n in metrics)]
    assert mean_row == ["0", "overall_mean", *(str(n / 4) for n in metrics)]
    assert stddev_row == ["1", "overall_std", *[""] * 20_000]
    assert subject_rows == [
        [
            str(subject + 2),
            f"s{subject}",
            *(str(n / 4) if n % 7 == subject else "" for n in metrics),
        ]
        for subject in range(7)
    ]


@pytest.mark.parametrize("broadcast_rows", [100_000, 100])
def test_writes_wide_exclusion_matrix_as_multiple_part_files(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(wide_csv, "PART_CELLS", 1)
    monkeypatch.setattr(wide_csv, "MIN_PART_LINES", 4)
    ledger_df = spark.range(20_000).selectExpr(
        "concat('s', id % 10) AS worker_id",
        "'ANT' AS task",
        "concat('note ', id) AS reason",
        "'behavior' AS stage",
    )
    with Output(spark, tmp_path).publish() as version:
        write_exclusion_matrix(version, ledger_df)
    parts = read_csv_parts(version.path("exclusion_matrix"))
    reason_ids = sorted(range(20_000), key=str)
    assert [part[0] for part in parts] == [
        ["worker_id", "task", "subject_task", *(f"note {n}" for n in reason_ids)]
    ] * 3
    assert [row for part in parts for row in part[1:]] == [
        [
            f"s{subject}",
            "ANT",
            f"s{subject}_ANT",
            *(str(int(n % 10 == subject)) for n in reason_ids),
        ]
        for subject in range(10)
    ]


def test_headers_and_values_support_arbitrary_text(spark, tmp_path):
    special_text = ' say "a",\r\nthen b\\ '
    cells = {
        special_text: special_text,
        "": "",
        "X": "1",
        "x": "2",
        "x_": "3",
        "Key": None,
    }
    rows = [(0, "a,b", cells), (1, None, {}), (2, " c", {"x": "4 "})]
    df = spark.createDataFrame(rows, "n long, key string, cells map<string, string>")
    with Output(spark, tmp_path).publish() as version:
        wide_csv.write_wide_csv(df, version.path("odd"), ["key"], "n")
        wide_csv.write_wide_csv(df.limit(0), version.path("empty"), ["n", "key"], "n")
    assert read_csv_parts(version.path("odd")) == [
        [
            ["key", "_", special_text, "Key_", "X", "x_", "x__"],
            ["a,b", "", special_text, "", "1", "2", "3"],
            [""] * 7,
            [" c", "", "", "", "", "4 ", ""],
        ]
    ]
    assert version.report("odd").first()[special_text] == special_text
    assert read_csv_parts(version.path("empty")) == [[["n", "key"]]]
