"""Tests for skew-handling utilities and physical query plans."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.support import (
    assert_same_rows,
    column,
    collect_rows,
    settings,
    read_table_rows,
)
from trialmill.functions.sql import literal, aliased_columns
from trialmill.operators.cohort import Cohort
from trialmill.operators.profiles import pair_profiles
from trialmill.queries import events, scores
from trialmill.queries.index import discover_queries
from trialmill.scale import lookups
from trialmill.scale.groups import Groups, add_row_numbers
from trialmill.scale.repeats import deduplicate_rows, tally
from trialmill.scale.staging import (
    SHARED_FOLDER,
    checkpoint,
    create_scratch_folder,
    get_shared_folder,
    stage,
)
from trialmill.scale.windows import (
    PrecedingMax,
    Lead,
    Lag,
    RunningSum,
    SlicedGroups,
    GroupAggregate,
    WholeGroups,
    drop_slice_columns,
)

MEASURES = {
    "total": GroupAggregate("avg(value)"),
    "so_far": RunningSum("value"),
    "earlier_max": PrecedingMax("value"),
    "previous": Lag("value"),
    "following": Lead("value"),
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where one run has most of the rows and a long sequence of nulls."""
    rng = random.Random(0)
    rows = [
        (
            run,
            3 * n,
            None if n < 70 and run == "hot" else rng.choice([None, *range(-9, 9)]),
        )
        for run, size in {"hot": 400, "a": 1, "b": 7, "c": 20}.items()
        for n in range(size)
    ]
    rng.shuffle(rows)
    return spark.createDataFrame(
        rows, "run_id string, row_idx bigint, value bigint"
    ).checkpoint()


def reference_measures(rows):
    result = []
    for row in rows:
        run_rows = sorted(
            (r for r in rows if r["run_id"] == row["run_id"]),
            key=lambda r: r["row_idx"],
        )
        values, idx = [r["value"] for r in run_rows], run_rows.index(row)
        non_null, preceding, through_current = (
            [v for v in frame if v is not None]
            for frame in (values, values[:idx], values[: idx + 1])
        )
        result.append(
            {
                **row,
                "total": sum(non_null) / len(non_null) if non_null else None,
                "so_far": sum(through_current) if through_current else None,
                "earlier_max": max(preceding, default=None),
                "previous": [None, *values][idx],
                "following": [*values, None][idx + 1],
            }
        )
    return result


def annotate(rows, windows):
    return windows.annotate(rows, **MEASURES)


@pytest.mark.parametrize("n_slices", [None, 1, 13])
def test_window_functions_match_python_reference(skewed, n_slices):
    window_keys = (["run_id"], ["row_idx"])
    windows = (
        SlicedGroups(*window_keys, n_slices) if n_slices else WholeGroups(*window_keys)
    )
    assert_same_rows(
        drop_slice_columns(annotate(skewed, windows)),
        reference_measures(collect_rows(skewed)),
    )


def test_slices_are_sized_by_row_count_staged_once_and_reduce_join_skew(
    spark, skewed, small_tasks, monkeypatch
):
    notes_df = spark.sql("FROM VALUES ('hot', 1) AS notes(run_id, note)")
    staged_dfs = []

    def join_and_annotate(rows, windows):
        rows = annotate(annotate(windows.attach(rows, notes_df), windows), windows)
        return rows.select("note", spark_partition_id().alias("task"), "so_far")

    monkeypatch.setattr(
        "trialmill.scale.windows.stage",
        lambda rows: staged_dfs.append(rows) or stage(rows),
    )
    monkeypatch.setattr("trialmill.scale.windows.broadcast_if_small", lambda rows: rows)
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe):
        rows = (
            Groups(skewed, ["run_id"], ["row_idx"])
            .with_windows(skewed, join_and_annotate)
            .collect()
        )
        assert [df.rdd.getNumPartitions() for df in staged_dfs] == [4 * 7]
    partition_sizes = Counter(row.task for row in rows if row.note)
    assert partition_sizes.total() == 400 and max(partition_sizes.values()) < 250


def test_only_large_groups_are_sliced(skewed, small_tasks):
    def label_strategy(rows, windows):
        return rows.select(
            "run_id", lit(type(windows).__name__).alias("kind")
        ).distinct()

    strategies = dict(
        Groups(skewed, ["run_id"], ["row_idx"])
        .in_order(skewed, label_strategy)
        .collect()
    )
    assert strategies == {"hot": "SlicedGroups", **dict.fromkeys("abc", "WholeGroups")}


@pytest.mark.parametrize("listable", [100, 0])
def test_removes_duplicates_regardless_of_large_group_count(
    skewed, small_tasks, monkeypatch, listable
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", listable)
    duplicated_df = skewed.union(skewed)
    result_df = Groups(duplicated_df, ["run_id"], ["row_idx"]).in_order(
        duplicated_df, annotate
    )
    assert_same_rows(result_df, reference_measures(collect_rows(skewed)))


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_group_join_matches_standard_join(spark, skewed, small_tasks, how):
    notes_df = spark.sql(
        "FROM VALUES ('hot', 1), ('b', 2), ('z', 3) AS notes(run_id, note)"
    )
    joined_df = Groups(skewed, ["run_id"]).join(skewed, notes_df, how)
    assert_same_rows(joined_df, skewed.join(notes_df, "run_id", how))


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_join_is_salted_when_hot_keys_cannot_be_collected(
    spark, skewed, small_tasks, monkeypatch, how
):
    monkeypatch.setattr("trialmill.scale.groups.fetch_if_small", lambda sizes: None)
    notes_df = spark.sql(
        "FROM VALUES ('hot', 1), ('b', 2), ('z', 3) AS notes(run_id, note)"
    )
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe):
        joined_df = Groups(skewed, ["run_id"], ["row_idx"]).join(skewed, notes_df, how)
        assert_same_rows(joined_df, skewed.join(notes_df, "run_id", how))
        assert (
            max(Counter(joined_df.select(spark_partition_id()).collect()).values())
            < 250
        )


def test_heavily_duplicated_row_is_counted_once(skewed):
    copies_df = (
        skewed.limit(1)
        .withColumn("copy", expr("explode(sequence(1, 5000))"))
        .drop("copy")
    )
    duplicated_df = skewed.union(copies_df).repartition(5)
    assert_same_rows(deduplicate_rows(duplicated_df), skewed)
    counts_df = (
        tally(duplicated_df, "value")
        .groupBy("run_id", "value")
        .agg(*aliased_columns(count="sum(n)"))
    )
    assert_same_rows(counts_df, skewed.groupBy("run_id", "value").count())


def test_rows_are_numbered_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(skewed, ["run_id", "row_idx"], "n")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert column(numbered_df, "n", ["run_id", "row_idx"]) == list(range(428))


def test_large_lookup_is_not_broadcast(skewed, monkeypatch):
    assert lookups.broadcast_if_small(skewed) is not skewed
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 100)
    assert lookups.broadcast_if_small(skewed) is skewed


def test_empty_lookup_preserves_nested_schema(spark):
    empty_df = (
        spark.range(3).where("id < 0").selectExpr("id", "struct(id AS mean) AS pool")
    )
    lookup_df = lookups.broadcast_if_small(empty_df)
    assert (lookup_df.schema, lookup_df.collect()) == (empty_df.schema, [])


def test_lookup_size_is_checked_before_collecting(spark, monkeypatch):
    wide_df = spark.range(3).selectExpr(
        "id", "array(repeat('x', 20000000 + int(id))) AS texts"
    )
    fetched, to_arrow = [], type(wide_df).toArrow
    monkeypatch.setattr(
        type(wide_df),
        "toArrow",
        lambda rows: fetched.append(to_arrow(rows)) or fetched[-1],
    )
    assert lookups.fetch_if_small(wide_df) is None
    # Avoid Arrow's nbytes, which can crash on the empty nested lists that Spark returns.
    assert sum(arrow_table.get_total_buffer_size() for arrow_table in fetched) < 1000


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER)
    assert create_scratch_folder(spark).startswith(shared_folder)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert checkpoint(spark.range(3)).count() == 3
    assert (
        shared_folder in checkpoint_dir
        and spark.sparkContext.getCheckpointDir() == checkpoint_dir
    )


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "value", ["it's", "a\\b\\", "${env:HOME}", "line\nbreak", 0.347, 1e-13]
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def get_query_plan(df, capsys, mode="simple"):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        df.explain(mode)
    return capsys.readouterr().out


def test_building_all_events_scans_and_shuffles_logs_once(spark, sample_folder, capsys):
    plan = get_query_plan(events.build_events_corrected(spark, sample_folder), capsys)
    assert plan.count("trial_logs.parquet") == 1
    assert len(re.findall(r"Exchange hashpartitioning\(run_id#\d+, \d+\)", plan)) == 1
    assert not re.search(
        "Python|SinglePartition|NestedLoop|Cartesian|view_history", plan
    )


@pytest.mark.parametrize(
    "name", ["build_events", "clean_logs", "runs_without_events", "event_etl_job"]
)
def test_job_shuffles_and_writes_rows_at_most_once(spark, sample_folder, name):
    spark.sparkContext.setJobGroup(name, name)
    n_results = discover_queries()[name](spark, sample_folder).toArrow().num_rows
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        n
        for job in tracker.getJobIdsForGroup(name)
        for n in tracker.getJobInfo(job).stageIds
    }
    attempts = [
        context.statusStore().lastStageAttempt(n)
        for n in stage_ids
        if tracker.getStageInfo(n)
    ]
    n_log_rows = (
        n_results
        if name == "event_etl_job"
        else len(read_table_rows(sample_folder, "trial_logs"))
    )
    assert (
        0
        < sum(attempt.shuffleWriteRecords() for attempt in attempts)
        < 1.15 * n_log_rows
    )
    assert sum(attempt.outputRecords() for attempt in attempts) < 1.15 * n_results


def test_single_task_query_pushes_down_run_filter_and_prunes_columns(
    spark, sample_folder, capsys
):
    plan = get_query_plan(events.events_attention(spark, sample_folder), capsys)
    assert "StringContains(run_id,ANT)" in plan
    assert not re.search(r"ReadSchema:.*\b(text|gain_amount|item_responses):", plan)


def test_single_score_query_pushes_down_task_filter_and_prunes_columns(
    spark, sample_folder, capsys
):
    plan = get_query_plan(scores.later_choice_rate(spark, sample_folder), capsys)
    assert "EqualTo(task,discountFix)" in plan
    assert "response_time" not in plan


def test_scoring_and_truncation_share_one_scan(odd_study, capsys):
    plan = get_query_plan(
        pair_profiles(Cohort.of(odd_study["task_events"]), with_cuts=True), capsys
    )
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == 1
    assert not re.search("Python|SinglePartition|Join", plan)


def test_scoring_codegen_stays_under_jit_method_size_limit(spark, odd_study, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        profiles_df = pair_profiles(Cohort.of(odd_study["task_events"]), with_cuts=True)
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(profiles_df, capsys, "codegen")
        )
    assert 0 < max(map(int, method_sizes)) < 8000
