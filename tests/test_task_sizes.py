"""Tests that Spark task count scales with log and event volume while task size stays bounded."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    settings,
    run_reference_sql,
)
from trialmill.queries.index import discover_queries
from trialmill.scale.groups import (
    TASK_BYTES,
    Groups,
    n_tasks,
    transform_per_run,
    group_by_run,
)
from trialmill.scale.splits import SPLIT_BYTES
from trialmill.scale.windows import WholeGroups
from trialmill.sources.study import Study

SORTING_QUERIES = [
    "build_events",
    "study_end_to_end",
    "trial_lineage",
    "clean_logs",
    "build_events_corrected",
    "derive_task_columns",
    "behavior_components",
    "cell_status",
    "combined_exclusions",
    "dataset_completeness",
    "dataset_report",
    "write_qc_state",
    "exclusion_ledger",
    "exclusion_ledger_corrected",
    "exclusion_matrix",
    "flag_missing",
    "retained_tasks",
    "qc_until_stable",
    "refresh_event_store",
]
SCORING_QUERIES = [
    "study_end_to_end",
    "cell_status",
    "combined_exclusions",
    "dataset_completeness",
    "dataset_report",
    "write_qc_state",
    "exclusion_ledger",
    "exclusion_ledger_corrected",
    "exclusion_matrix",
    "flag_missing",
    "retained_tasks",
    "qc_until_stable",
]
LOG_QUERIES = [
    "clean_logs",
    "build_events_corrected",
    "derive_task_columns",
]


class WindowIntercepted(Exception):
    """Raised to abort a query at its first window operation and capture the input DataFrame."""


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_window_partition_count_scales_with_input_size(
    spark, odd_folder, monkeypatch, name
):
    def intercept_window(self, df, /, **measures):
        raise WindowIntercepted(df)

    monkeypatch.setattr(WholeGroups, "annotate", intercept_window)
    with settings(spark, {TASK_BYTES: "500000"}), pytest.raises(
        WindowIntercepted
    ) as exc_info:
        discover_queries()[name](spark, odd_folder)
    assert exc_info.value.args[0].rdd.getNumPartitions() > n_tasks(spark)


@pytest.mark.parametrize("n_rows", [10_000, 40_000])
def test_partition_size_stays_bounded_as_table_grows(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "string(id div 10) AS run_id", "id % 10 AS row_idx"
    )
    with settings(
        spark, {TASK_BYTES: "48000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = group_by_run(df).join(
            df, df.select("run_id").distinct(), "left_semi"
        )
        for result_df in (
            transform_per_run(df, lambda part_df, windows: part_df),
            joined_df,
        ):
            rows_per_partition = Counter(
                result_df.select(spark_partition_id()).collect()
            )
            assert (
                rows_per_partition.total() == n_rows
                and max(rows_per_partition.values()) < 1500
            )


def test_event_store_matches_reference_with_small_partitions(
    spark, odd_folder, tmp_path
):
    with settings(spark, {TASK_BYTES: "500000"}):
        stored_df = discover_queries()["refresh_event_store"](
            spark, odd_folder, tmp_path
        )
    assert_same_rows(stored_df, run_reference_sql(odd_folder, "refresh_event_store"))
    files_per_dir = Counter(
        path.parent for path in tmp_path.glob("logs/*/delivered/rows/*.parquet")
    )
    assert max(files_per_dir.values()) > n_tasks(spark)


@pytest.mark.parametrize("name", SCORING_QUERIES)
def test_event_aggregation_uses_single_size_based_shuffle(
    spark, odd_folder, monkeypatch, capsys, name
):
    original_annotate = WholeGroups.annotate

    def intercept_aggregated_events(self, df, /, **measures):
        if "entries" in df.columns:
            raise WindowIntercepted(df)
        return original_annotate(self, df, **measures)

    monkeypatch.setattr(WholeGroups, "annotate", intercept_aggregated_events)
    # The logs yield fewer events than the study stores, so splitting them requires a smaller task size.
    task_bytes = "100000" if name == "study_end_to_end" else "500000"
    with settings(spark, {TASK_BYTES: task_bytes}), pytest.raises(
        WindowIntercepted
    ) as exc_info:
        discover_queries()[name](spark, odd_folder)
    exc_info.value.args[0].explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert len(shuffles) == 1 and "REPARTITION_BY_NUM" in shuffles[0]


def test_lineage_join_partition_count_scales_with_input_size(
    spark, odd_folder, tmp_path
):
    with settings(
        spark, {TASK_BYTES: "500000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        lineage_df = discover_queries()["trial_lineage"](spark, odd_folder, tmp_path)
    assert len(lineage_df.inputFiles()) > n_tasks(spark)
    assert_same_rows(lineage_df, run_reference_sql(odd_folder, "trial_lineage"))


@pytest.mark.parametrize("name", ["trial_logs", "task_events"])
def test_large_table_is_fully_read_in_small_splits(spark, tmp_path, name):
    rows = ({"run_id": f"run {n // 100}", "row_idx": n} for n in range(10_000))
    (study_dir := tmp_path / "wave [1]").mkdir()
    pq.write_table(
        make_arrow_table(name, rows), study_dir / f"{name}.parquet", row_group_size=100
    )
    with settings(spark, {SPLIT_BYTES: "20000"}):
        original_conf = spark.conf.getAll
        df = Study(spark, study_dir)[name]
        assert df.sparkSession is spark and spark.conf.getAll == original_conf
    actual_rows = df.select("row_idx", spark_partition_id()).collect()
    assert sorted(row_idx for row_idx, _ in actual_rows) == list(range(10_000))
    assert (
        max(Counter(partition_id for _, partition_id in actual_rows).values()) <= 2000
    )


@pytest.mark.parametrize("name", LOG_QUERIES)
def test_logs_are_read_in_small_splits_before_shuffle(
    spark, odd_folder, monkeypatch, name
):
    def intercept_shuffle(self, df):
        raise WindowIntercepted(df)

    monkeypatch.setattr(Groups, "together", intercept_shuffle)
    with settings(spark, {SPLIT_BYTES: "5000"}), pytest.raises(
        WindowIntercepted
    ) as exc_info:
        discover_queries()[name](spark, odd_folder)
    assert exc_info.value.args[0].rdd.getNumPartitions() > n_tasks(spark)
