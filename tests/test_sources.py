"""Tests for reading source files. The malformed file contents are synthetic."""

import csv
import io

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from tests.support import column, day, collect_rows, table
from trialmill.functions.text import to_type
from trialmill.sources.delimited import split_files
from trialmill.sources.deliveries import read_file_tree, get_unreadable_files
from trialmill.sources.event_files import extract_event_rows, parse_event_files
from trialmill.sources.raw_logs import (
    RAW_CSV,
    build_file_manifest,
    extract_log_rows,
    parse_raw_files,
)
from trialmill.sources.review_sheet import (
    build_failed_scan_flags,
    read_review_sheets,
    find_unidentified_failures,
)
from trialmill.sources.scan_reports import read_scans


def files(spark, contents):
    return table(
        spark, "raw_files", [{"path": p, "content": c} for p, c in contents.items()]
    )


cells = st.text(alphabet='a ,"\\\r\n\té \U0001f31f', max_size=5)
csv_tables = st.integers(1, 4).flatmap(
    lambda width: st.lists(
        st.lists(cells, min_size=width, max_size=width), min_size=1, max_size=4
    )
)


@given(st.lists(csv_tables, min_size=15, max_size=25))
@example_settings(max_examples=8, deadline=None, database=None, derandomize=True)
def test_python_csv_writer_output_round_trips(spark, tables):
    contents = {}
    for idx, records in enumerate(tables):
        csv.writer(buffer := io.StringIO()).writerows(records)
        contents[str(idx)] = buffer.getvalue()
    for file in collect_rows(split_files(files(spark, contents), RAW_CSV)):
        assert file["status"] == "ok"
        assert [file["header"], *file["records"]] == tables[int(file["path"])]


def test_columns_resolve_by_name_and_extra_columns_keep_original_names(spark):
    contents = {
        "raw/a/s1_ANT.csv": 'rt,text\n1,"two\nlines"\n\n2\n',
        "raw/a/s2_ANT.csv": "\N{BYTE ORDER MARK}TEXT,Hz,rt\r\n x ,60,NA",
    }
    logs_df = extract_log_rows(parse_raw_files(files(spark, contents))).orderBy(
        "run_id", "row_idx"
    )
    assert logs_df.select(
        "worker_id", "row_idx", "rt", "text", "extra_columns"
    ).collect() == [
        ("s1", 0, 1.0, "two\nlines", {}),
        ("s1", 1, 2.0, None, {}),
        ("s2", 0, None, " x ", {"Hz": "60"}),
    ]


def test_very_long_field_is_not_truncated(spark):
    text = 'a "quoted", word\n' * 40_000
    content = 'text\n"{}"'.format(text.replace('"', '""'))
    assert column(
        extract_log_rows(parse_raw_files(files(spark, {"x": content}))), "text"
    ) == [text]


def test_unreadable_files_are_listed_with_a_reason(spark):
    contents = {
        "a": None,
        "b": "\n\n",
        "c": 'rt\n"1',
        "d": "rt\n1,2",
        "e": "rt",
        "f": "rt\n1",
    }
    parsed_df = parse_raw_files(files(spark, contents))
    reasons = dict(get_unreadable_files(parsed_df).select("path", "reason").collect())
    assert reasons == {"a": "empty", "b": "empty", "c": "open_quote", "d": "ragged"}
    assert column(extract_log_rows(parsed_df), "run_id") == ["f"]


def test_latest_version_with_null_content_supersedes_earlier_version(spark):
    versions = [
        {"path": "raw/plain", "received_at": day(1), "content": "rt\n1"},
        *[{"path": "raw/plain", "received_at": day(2), "content": None}] * 2,
    ]
    entry = build_file_manifest(table(spark, "raw_files", versions)).first()
    assert (entry.n_versions, entry.status, entry.n_records) == (2, "empty", None)
    assert (entry.worker_id, entry.label, entry.events_name) == (
        "plain",
        None,
        "plain_events.tsv",
    )


@pytest.mark.parametrize(
    "kind, expected",
    [
        (
            "int",
            {
                "71.0": 71,
                "-1": -1,
                "1e2": 100,
                "71.5": None,
                "3000000000": None,
                "7 ": None,
            },
        ),
        (
            "bigint",
            {"9007199254740993": 9007199254740993, "4.0": 4, "4.1": None, "x": None},
        ),
        (
            "double",
            {".5": 0.5, "5e-05": 5e-05, "1d": None, "Infinity": None, "1e999": None},
        ),
        ("boolean", {"TRUE": True, "False": False, "1": None, "yes": None}),
    ],
)
def test_invalid_values_are_cast_to_null(spark, kind, expected):
    raw_df = spark.createDataFrame([(text,) for text in expected], "cell string")
    assert dict(raw_df.selectExpr("cell", to_type("cell", kind)).collect()) == expected


def test_reads_only_event_files_matching_path_pattern(spark, catalog):
    text = (
        "worker_id\tkey_press\tcorrect_response\nn/a\t1\t1\ns1\t71.0\t71\ns1\tn/a\tn/a"
    )
    name = "x_stopSignal_events.tsv"
    subpaths = (f"func/{name}", f"beh/{name}", f"func/{name}.bak")
    paths = [f"sub-s1/ses-1/{subpath}" for subpath in subpaths]
    events_df = extract_event_rows(
        parse_event_files(files(spark, dict.fromkeys(paths, text)), catalog)
    )
    assert events_df.select("run_id", "row_idx", "correct").orderBy(
        "row_idx"
    ).collect() == [
        (paths[0], 1, 1.0),
        (paths[0], 2, 0.0),
    ]


def test_only_finite_top_level_numbers_are_parsed_as_metrics(spark):
    expected = {
        '{"snr": 2, "tsnr": NaN}': ("ok", 2.0, None),
        '{"snr": "0.3", "tsnr": 4.5}': ("ok", None, 4.5),
        '{"snr": true, "x": {"tsnr": 1}}': ("ok", None, None),
        '{"snr": 2, "tsnr": 4': ("broken", None, None),
        '{"snr": 2} and more': ("broken", None, None),
        '{"snr": 2},"x":1': ("broken", None, None),
        '{"snr": 2},{"snr": 3}': ("broken", None, None),
        '{"snr": 2}]': ("broken", None, None),
        "null": ("broken", None, None),
        '[{"snr": 2}]': ("broken", None, None),
        "": ("empty", None, None),
    }
    scans_df = read_scans(
        files(spark, {text: text for text in expected}), ["snr", "tsnr"]
    )
    assert {r.path: (r.status, r.snr, r.tsnr) for r in scans_df.collect()} == expected


def test_read_file_tree_returns_relative_paths(spark, tmp_path):
    root = tmp_path / "site [1] 100%"
    (root / "raw" / "day 1").mkdir(parents=True)
    (root / "raw" / "day 1" / "s1_ANT.csv").write_bytes("text\r\n星".encode())
    (root / "notes.txt").write_text("not a log")
    actual = (
        read_file_tree(spark, str(root), "*.csv").select("path", "content").collect()
    )
    assert actual == [("raw/day 1/s1_ANT.csv", "text\r\n星")]


def test_builds_failed_scan_flags_from_review_sheet(spark):
    sheet = "task,subject,good_on_final_check,okay\nWATT3,7.0,no,\nANT,8,No,\nDPX,,no,x"
    reviews_df = read_review_sheets(files(spark, {"sheet.csv": sheet}))
    assert build_failed_scan_flags(reviews_df).collect() == [
        ("s7", "WATT", "MRIQC_fail")
    ]
    assert column(find_unidentified_failures(reviews_df), "task", "task") == ["DPX"]


def test_unreadable_review_sheet_fails_job(spark):
    with pytest.raises(Exception, match="unreadable review sheet"):
        build_failed_scan_flags(
            read_review_sheets(files(spark, {"sheet.csv": 'task\n"A'}))
        ).collect()
