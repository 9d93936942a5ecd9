"""Tests for writing per-task tables in a single pass."""

from pathlib import Path

import pytest

from tests.support import collect_rows
from trialmill.queries.index import discover_queries
from trialmill.sinks.outputs import Output
from trialmill.sinks.task_tables import write_task_tables


def test_task_partitions_have_own_schemas_and_root_has_full_schema(spark, tmp_path):
    column_names = [f"c{n:03d}" for n in range(130)]
    df = spark.range(0, 130, 1, 3).selectExpr(
        *(
            f"IF(id = {n} AND id % 5 > 0, id, NULL) AS {name}"
            for n, name in enumerate(column_names)
        ),
        "IF(id % 2 = 0, 'even', 'o/dd 100%') AS task",
        "double(NULL) AS onset",
        "IF(id = 1, map('a', 'b'), NULL) AS `B.b`",
    )
    with Output(spark, tmp_path).publish() as version:
        stored_df = write_task_tables(
            version, "rows", df, ["absent", "o/dd 100%", "even"], ["onset"]
        )

    even_df, odd_df = (
        version.table(f"rows/{path.name}")
        for path in sorted(Path(version.path("rows")).glob("task=*"))
    )
    assert even_df.columns == [
        "onset",
        *(column_names[n] for n in range(0, 130, 2) if n % 5),
    ]
    assert odd_df.columns == [
        "onset",
        "B.b",
        *(column_names[n] for n in range(1, 130, 2) if n % 5),
    ]
    assert odd_df.where("c001 = 1").first()["B.b"] == {"a": "b"}
    assert (
        version.table("rows").columns
        == stored_df.columns
        == ["onset", "B.b", *column_names, "task"]
    )
    assert (even_df.count(), odd_df.count(), stored_df.count()) == (65, 65, 130)


@pytest.mark.parametrize(
    ("query", "name", "leading"),
    [("build_events", "events", ["onset", "duration"]), ("clean_logs", "cleaned", [])],
)
def test_jobs_write_task_tables_without_caching(
    spark, odd_folder, catalog, tmp_path, monkeypatch, query, name, leading
):
    monkeypatch.setattr(type(spark.range(1)), "persist", None)
    discover_queries()[query](spark, odd_folder, tmp_path)
    version = Output(spark, tmp_path).current()
    rows = collect_rows(version.table(name))
    for task in catalog.behavior_tasks:
        populated_columns = {
            column
            for row in rows
            if row["task"] == task
            for column, value in row.items()
            if value is not None
        }
        assert version.table(f"{name}/task={task}").columns == leading + sorted(
            populated_columns - {"task", *leading}
        )
