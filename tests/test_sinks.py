"""Tests for versioned outputs, keyed tables and per-run files."""

from pathlib import Path

import pytest

from tests.support import column, table
from trialmill.folders import Location
from trialmill.plans.event_etl import CLEANED_FILE_LAYOUT, export_event_files
from trialmill.plans.stores import CohortStore
from trialmill.sinks import archive, run_files, text_trees
from trialmill.sinks.keyed import KeyedTable
from trialmill.sinks.outputs import Output
from trialmill.sources.deliveries import read_file_tree
from trialmill.sources.event_files import extract_event_rows, parse_event_files


def values(spark, *rows):
    return spark.sql(
        f"FROM VALUES {', '.join(map(str, rows))} AS t(key, version, value)"
    )


def inject_failure(df):
    return df.selectExpr(
        "key", "version", "IF(key = 'a', raise_error('lost'), value) AS value"
    )


def test_rerun_replaces_output_but_interrupted_run_does_not(spark, tmp_path):
    output = Output(spark, tmp_path / "out [1]")
    assert not output.exists()
    for value in ("first", "second"):
        with output.publish() as version:
            version.write_table("rows", values(spark, ("a", 1, value)))
    with pytest.raises(KeyboardInterrupt), output.publish() as version:
        version.write_table("rows", values(spark, ("a", 1, "third")))
        raise KeyboardInterrupt
    assert column(output.current().table("rows"), "value", "key") == ["second"]


def test_report_reads_back_sorted_with_text_intact(spark, tmp_path):
    rows = [("b", 2, ' padded, "quoted" '), ("a", 1, "two\nlines")]
    with Output(spark, tmp_path).publish() as version:
        report_df = version.write_report("report", values(spark, *rows), order=["key"])
    assert report_df.collect() == sorted(rows)


def test_upsert_replaces_all_rows_for_affected_keys(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path, ["key"])
    keyed_table.reset(
        values(spark, ("a", 1, "x"), ("a", 1, "y"), ("b", 1, "x"), ("c", 1, "x"))
    )
    updates_df = values(spark, ("a", 0, "z"), ("d", 0, "z"))
    expected = [("a", 0, "z"), ("c", 1, "x"), ("d", 0, "z")]
    for _ in range(2):
        keyed_table.replace(updates_df, touched=values(spark, ("b", 0, "")))
        assert sorted(keyed_table.read().collect()) == expected
    with pytest.raises(Exception, match="lost"):
        keyed_table.replace(
            inject_failure(values(spark, ("a", 2, "w"), ("c", 2, "w")).repartition(2))
        )
    keyed_table.compact()
    assert sorted(keyed_table.read().collect()) == expected
    assert len({Path(file).parent for file in keyed_table.read().inputFiles()}) == 1


def test_repeated_upserts_trigger_compaction(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path, ["key"])
    for version, key in enumerate("abcab"):
        keyed_table.replace(values(spark, (key, version, "x")))
    assert sorted(keyed_table.read().collect()) == [
        ("a", 3, "x"),
        ("b", 4, "x"),
        ("c", 2, "x"),
    ]
    assert len({Path(file).parent for file in keyed_table.read().inputFiles()}) == 2


def test_stale_versions_are_ignored_even_after_compaction(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path, ["key"], newest_by="version")
    keyed_table.replace(
        values(spark, ("a", 5, "new")), touched=values(spark, ("b", 5, ""))
    )
    keyed_table.replace(values(spark, ("a", 4, "old"), ("c", 1, "old")))
    keyed_table.compact()
    keyed_table.replace(
        values(spark, ("a", 3, "old"), ("b", 3, "old"), ("c", 3, "new"))
    )
    assert sorted(keyed_table.read().collect()) == [("a", 5, "new"), ("c", 3, "new")]


def test_export_names_files_by_run_id_and_prevents_path_traversal(spark, tmp_path):
    valid_paths = ["sub-s1/func/a_events.tsv", "a/" * 12 + "é " * 80 + ".tsv", "a.tsv"]
    run_ids = [
        *valid_paths,
        "../../up.tsv",
        "/abs.tsv",
        "",
        "x" * 300,
        "a//b.tsv",
        "a",
        "a.tsv/b.tsv",
    ]
    events_df = table(
        spark, "task_events", [{"run_id": r, "row_idx": 3, "onset": 1} for r in run_ids]
    )
    output = Output(spark, tmp_path / "my out%20put")
    assert column(export_event_files(events_df, output), "run_id", "run_id") == sorted(
        run_ids
    )

    events_dir = Path(output.current().path("events"))
    assert sorted(events_dir.rglob("*.tsv")) == sorted(tmp_path.rglob("*.tsv"))
    manifest_df = output.current().table("events_manifest")
    assert column(manifest_df.where("NOT renamed"), "path", "path") == sorted(
        valid_paths
    )
    assert list(events_dir.glob("renamed.runs/*/up.tsv"))
    header, line = (events_dir / run_ids[0]).read_text().splitlines()
    assert header.split("\t")[:2] == ["onset", "duration"]
    assert line.split("\t")[:2] == ["1.0", "n/a"]


def test_export_supports_filesystem_accessible_only_through_spark(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.lab.link./share", tmp_path.as_uri())
    texts = {"a/b.tsv": "two\nlines", "c.tsv": "plain"}
    rows = [
        {"run_id": run_id, "row_idx": 0, "trial_id": text}
        for run_id, text in texts.items()
    ]
    output = Output(spark, "viewfs://lab/share/out")
    exported_df = export_event_files(table(spark, "task_events", rows), output)
    assert dict(exported_df.select("run_id", "trial_id").collect()) == texts
    assert (output.current().folder / "events" / "path=c.tsv").exists()


def test_run_of_any_length_exports_to_one_file_without_data_loss(
    spark, catalog, tmp_path
):
    long_run, sparse_run = (
        f"sub-s1/ses-2024.01.05 é/func/{name}_ANT_events.tsv" for name in "ab"
    )
    generated_df = spark.range(250_002).selectExpr(
        f"IF(id < 250000, '{long_run}', '{sparse_run}') AS run_id",
        "IF(id < 250000, id, id % 2 * 100000) AS row_idx",
        "double(id) AS onset",
        "'s1' AS worker_id",
    )
    events_df = table(spark, "task_events").unionByName(
        generated_df, allowMissingColumns=True
    )
    output = Output(spark, tmp_path / "export")
    exported_df = export_event_files(events_df, output).where(
        "event_idx = onset % 250000"
    )
    assert exported_df.count() == 250_002

    files_df = read_file_tree(spark, output.current().path("events"))
    store = CohortStore(spark, tmp_path / "store")
    store.start(events_df.limit(0))
    store.merge(files_df, catalog)
    assert files_df.count() == 2
    assert dict(store.summary().select("run_id", "n_events").collect()) == {
        long_run: 250_000,
        sparse_run: 2,
    }


def test_header_includes_column_populated_only_in_later_chunk(spark, tmp_path):
    df = spark.sql(
        "FROM VALUES ('a.csv', 0, 1, NULL), ('a.csv', 99999, NULL, 2) t(run_id, n, x, y)"
    )
    with Output(spark, tmp_path).publish() as version:
        chunks = run_files.render_run_files(df, CLEANED_FILE_LAYOUT, ["run_id"], "n")
        run_files.write_run_files(version, "logs", chunks)
    assert Path(version.path("logs/a_cleaned.csv")).read_text() == "x,y\n1,\n,2\n"


def test_embedded_quotes_round_trip_in_quoted_and_unquoted_fields(
    spark, catalog, tmp_path
):
    plain = ['say "red"', 'an odd "', 'ends"']
    needs_quoting = ['"lead', '"a"', "a\tb", '"\r\n"\t']
    rows = [
        {
            "run_id": f"sub-s1/ses-{n}/func/ANT_events.tsv",
            "row_idx": k,
            "worker_id": "s1",
            "trial_id": text,
        }
        for n, texts in enumerate((plain, needs_quoting))
        for k, text in enumerate(texts)
    ]
    output = Output(spark, tmp_path)
    exported_df = export_event_files(table(spark, "task_events", rows), output)
    assert (
        column(exported_df, "trial_id", ["run_id", "event_idx"])
        == plain + needs_quoting
    )
    files_df = read_file_tree(spark, output.current().path("events")).where(
        "contains(path, 'ses-0')"
    )
    assert (
        column(extract_event_rows(parse_event_files(files_df, catalog)), "trial_id")
        == plain
    )


def test_transient_filesystem_error_is_raised_instead_of_changing_layout(
    spark, tmp_path, monkeypatch
):
    class UnreachableFileSystem:
        def from_uri(uri):
            raise OSError("timed out")

    monkeypatch.setattr(text_trees, "FileSystem", UnreachableFileSystem)
    with pytest.raises(OSError, match="timed out"):
        text_trees.create_file_tree(Location(spark, str(tmp_path)), "events")


def test_point_lookup_reads_one_file_per_part(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "FILE_ROWS", 10)
    keyed_table = KeyedTable(spark, tmp_path, ["key"], found_by=["key"])
    keyed_table.reset(values(spark, ("a", 0, "x")).limit(0))
    for version in (1, 2):
        keyed_table.replace(
            values(spark, *((f"k{n}", version, "x") for n in range(50)))
        )
    matched_df = keyed_table.read(among=values(spark, ("k7", 0, "")).select("key"))
    assert matched_df.collect() == [("k7", 2, "x")]
    assert (len(matched_df.inputFiles()), len(keyed_table.read().inputFiles())) == (
        2,
        2 * 5,
    )
    assert (
        keyed_table.read(
            among=spark.range(50_000).selectExpr("'new' || id AS key")
        ).inputFiles()
        == []
    )
