"""Test reading large files across multiple Spark tasks. All contents, valid and malformed, are synthetic."""

import csv
import io
import random
from pathlib import Path
from unittest import mock

import pytest

from tests.support import (
    assert_same_rows,
    column,
    settings,
    run_reference_sql,
    read_table_rows,
    table,
)
from trialmill.operators.cleaning import EtlRules
from trialmill.plans.event_etl import export_event_files, run_event_etl
from trialmill.queries.events import COMMON_COLUMNS
from trialmill.queries.index import discover_queries
from trialmill.scale.groups import MAX_GROUP_ROWS
from trialmill.scale.windows import SlicedGroups
from trialmill.settings import EtlOptions
from trialmill.sinks import run_files
from trialmill.sinks.outputs import Output
from trialmill.sources import chunks
from trialmill.sources.deliveries import (
    MAX_FILE_BYTES,
    get_latest_files,
    read_file_tree,
    get_unreadable_files,
)
from trialmill.sources.event_files import EVENT_TSV, parse_event_files
from trialmill.sources.raw_logs import RAW_CSV, parse_raw_files
from trialmill.streaming.deliveries import EventEtlStream

BOM = "\N{BYTE ORDER MARK}"


@pytest.fixture
def short_splits(spark, monkeypatch):
    """Configure 700-byte input splits and three-line chunks."""
    monkeypatch.setattr(chunks, "CHUNK_LINES", 3)
    split_conf = {
        "maxPartitionBytes": "700",
        "openCostInBytes": "0",
        "maxPartitionNum": "8",
    }
    with settings(
        spark,
        {
            MAX_FILE_BYTES: "12",
            **{f"spark.sql.files.{k}": v for k, v in split_conf.items()},
        },
    ):
        yield


def write_tree(root: Path, contents: dict[str, str]) -> str:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content.encode(errors="surrogateescape"))
    return str(root)


def random_csv(rng, n_records):
    def make_field():
        return "".join(
            rng.choices('ab ,"\r\n\n\né\U0001f31f', k=rng.choice([0, 1, 4, 30]))
        )

    writer = csv.writer(
        buffer := io.StringIO(), lineterminator=rng.choice(["\r\n", "\r\n\n"])
    )
    writer.writerows(
        [
            ["rt", "text", "odd\nname"],
            *([n, make_field(), make_field()] for n in range(n_records)),
        ]
    )
    return buffer.getvalue()


def test_split_tsv_read_matches_whole_file_read(spark, catalog, tmp_path, short_splits):
    make_path = "sub-s1/ses-1 a+b 100%/func/{}_stroop_events.tsv".format
    body = "".join(f's1\t{n}\t"é\r{n}\r\n' + "\n" * (n % 7 == 0) for n in range(400))
    contents = {
        make_path("long"): BOM
        + "\n" * 9
        + "WORKER_ID\tonset\ttrial_id\n"
        + body
        + "s1\t400",
        make_path("ragged"): "worker_id\tonset\ttrial_id\n"
        + body
        + "s1\t1\t2\t3\n"
        + body,
        make_path("blank"): "\r\n" * 500,
        make_path("short"): "onset\n1",
        make_path("void"): "",
    }
    root = write_tree(tmp_path, contents)
    blocks = read_file_tree(spark, root, dialect=EVENT_TSV).checkpoint()
    columns = (
        "path",
        "received_at",
        "status",
        "row_idx",
        "worker_id",
        "onset",
        "trial_id",
    )
    parsed, baseline = (
        parse_event_files(df, catalog).select(*columns)
        for df in (blocks, read_file_tree(spark, root))
    )
    assert_same_rows(parsed, baseline)
    assert column(parsed.where(f"path = '{make_path('long')}'"), "onset") == list(
        range(401)
    )
    assert sorted(row.reason for row in get_unreadable_files(parsed).collect()) == [
        "empty",
        "empty",
        "ragged",
    ]
    assert blocks.selectExpr("max(length(content))").first()[0] < 100

    lines = spark.read.text(str(tmp_path / make_path("long")), lineSep="\n")
    assert lines.rdd.getNumPartitions() > 3
    assert (
        chunks.group_lines_into_chunks(lines, path="'long'")
        .select("chunk.start")
        .distinct()
        .count()
        > 3
    )


def test_quoted_newlines_are_parsed_across_split_and_chunk_boundaries(
    spark, tmp_path, short_splits
):
    rng = random.Random(4)
    valid_csv = random_csv(rng, 150)
    multiline_field = "a line\n" * 400
    contents = {
        "sound": BOM + valid_csv,
        "two marks": BOM * 2 + valid_csv[: valid_csv.index("\n9,")],
        "tall cell": f'rt,text\n1,"{multiline_field}"\n2,\udcff\udce2\r',
        "open early": 'rt,text\n1,"open\n' + multiline_field,
        "open and ragged": valid_csv + '1,2,3,4\n5,"cut\noff',
        "ragged": valid_csv + '1,"2\n\n\n\n",3,4\n',
        **{f"soup {n}": "".join(rng.choices('a,"\n\n\r', k=60)) for n in range(10)},
        **{
            f"wide soup {n}": ",".join("abcdefgh")
            + "".join(rng.choices('a,"\n\n\r', k=90))
            for n in range(20)
        },
    }
    root = write_tree(tmp_path, contents)
    blocks = read_file_tree(spark, root, dialect=RAW_CSV).checkpoint()
    columns = ("path", "status", "row_idx", "rt", "text", "extra_columns")
    parsed, baseline = (
        parse_raw_files(df).select(*columns)
        for df in (blocks, read_file_tree(spark, root))
    )
    assert_same_rows(parsed, baseline)
    expected = [
        record[1] or None
        for record in csv.reader(io.StringIO(valid_csv, newline=""))
        if record
    ]
    assert column(parsed.where("path = 'sound'"), "text") == expected[1:]
    assert column(parsed.where("path = 'tall cell'"), "text")[0] == multiline_field
    assert (
        blocks.where("path != 'tall cell'")
        .selectExpr("max(length(content))")
        .first()[0]
        < 300
    )


def test_event_etl_on_file_blocks_matches_reference(
    spark, odd_folder, odd_study, tmp_path, monkeypatch
):
    def is_safe_stroop_path(path):
        return "stroop" in path and ".." not in path

    logs = {
        row["path"]: row["content"] or ""
        for row in run_reference_sql(odd_folder, "csv_files")
        if is_safe_stroop_path(row["path"])
    }
    monkeypatch.setattr(chunks, "CHUNK_LINES", 10)
    with settings(spark, {MAX_FILE_BYTES: "4000"}):
        blocks = read_file_tree(
            spark, write_tree(tmp_path / "logs", logs), dialect=RAW_CSV
        )
    assert blocks.count() > 2 * len(logs)
    rules = EtlRules.of(odd_study, EtlOptions(tasks=("stroop",)))
    events = run_event_etl(blocks, rules, Output(spark, tmp_path / "out")).select(
        *COMMON_COLUMNS
    )
    assert_same_rows(
        events,
        [
            row
            for row in run_reference_sql(odd_folder, "event_etl_job")
            if is_safe_stroop_path(row["run_id"])
        ],
    )


def test_streaming_etl_slices_large_logs(spark, odd_folder, odd_study, tmp_path):
    batch = table(
        spark,
        "raw_files",
        [
            row
            for row in read_table_rows(odd_folder, "raw_files")
            if "stroop" in row["path"]
        ],
    )
    job = EventEtlStream(
        spark, tmp_path, EtlRules.of(odd_study, EtlOptions(tasks=("stroop",)))
    )
    with (
        settings(spark, {MAX_FILE_BYTES: "4000", MAX_GROUP_ROWS: "20"}),
        mock.patch(
            "trialmill.scale.groups.SlicedGroups", wraps=SlicedGroups
        ) as sliced_groups_spy,
    ):
        job.store(batch)
    assert sliced_groups_spy.called
    expected = [
        row
        for row in run_reference_sql(odd_folder, "event_etl_job")
        if "stroop" in row["run_id"]
    ]
    assert_same_rows(job.result().select(*COMMON_COLUMNS), expected)


@pytest.mark.parametrize(
    "name",
    ["scan_raw_logs", "raw_file_manifest", "scan_event_files", "event_file_audit"],
)
def test_large_files_in_a_table_are_parsed_in_blocks(
    spark, odd_folder, monkeypatch, name
):
    monkeypatch.setattr(chunks, "CHUNK_LINES", 4)
    with settings(spark, {MAX_FILE_BYTES: "3000"}):
        assert_same_rows(
            discover_queries()[name](spark, odd_folder),
            run_reference_sql(odd_folder, name),
        )


def test_large_file_in_a_table_is_distributed_across_partitions(spark, short_splits):
    files = table(spark, "raw_files", [{"path": "a", "content": "rt\n" + "1\n" * 299}])
    blocks = (
        get_latest_files(files, RAW_CSV)
        .selectExpr("first_row", "spark_partition_id()")
        .collect()
    )
    assert sorted(first_row for first_row, _ in blocks) == [0, *range(2, 299, 3)]
    assert len({partition_id for _, partition_id in blocks}) > 1


def test_extracts_byte_ranges_across_chunks_and_pages_at_offsets_over_4_gib(spark):
    data = "".join(f"{n} 星\n" for n in range(30_000)).encode()
    base_offset = 5 << 30
    bounds = [
        0,
        *(data.index(b"\n", offset) + 1 for offset in (10, 70_000, 70_100, 200_000)),
        len(data),
    ]
    chunk_rows = [
        ("a", base_offset + start, data[start:end].decode())
        for start, end in zip(bounds, bounds[1:])
    ]
    valid_ranges = [
        (0, 1),
        (6, bounds[4] - 1),
        (bounds[2], bounds[3]),
        (bounds[3] - 1, len(data)),
    ]
    range_rows = [
        ("a", base_offset + start, end - start)
        for start, end in [*valid_ranges, (bounds[4], len(data) + 1)]
    ]
    actual = chunks.extract_byte_ranges(
        spark.createDataFrame(chunk_rows, "path string, offset long, text string"),
        spark.createDataFrame(
            [*range_rows, ("gone", base_offset, 1)],
            "path string, offset long, n_bytes int",
        ),
    )
    assert column(actual, "text", "offset") == [
        data[start:end].decode() for start, end in valid_ranges
    ]


def test_large_file_is_read_back_in_ranges_on_hadoop_only_filesystem(
    spark, tmp_path, short_splits, monkeypatch
):
    monkeypatch.setattr(run_files, "PIECE_ROWS", 7)
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./share", tmp_path.as_uri()
    )
    trial_ids = [f'"é\r\n\n{n}' if n % 3 else f'plain " {n}' for n in range(100)]
    rows = [
        {"run_id": "a/b.tsv", "row_idx": n, "trial_id": trial_id}
        for n, trial_id in enumerate(trial_ids)
    ]
    output = Output(spark, "viewfs://far/share/out")
    assert (
        column(
            export_event_files(table(spark, "task_events", rows), output),
            "trial_id",
            "event_idx",
        )
        == trial_ids
    )
