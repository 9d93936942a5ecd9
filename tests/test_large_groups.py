"""Test skew handling: oversized subjects and runs are split across Spark tasks according to their size."""

import pytest

from tests.odd_study import make_run_events, write_study
from tests.support import assert_same_rows, settings, run_reference_sql
from trialmill.operators.features import TaskFeatures
from trialmill.plans import screening
from trialmill.queries.index import discover_queries
from trialmill.scale.groups import TASK_BYTES, Groups, n_tasks
from trialmill.scale.windows import SlicedGroups
from trialmill.tasks import SUBJECT_TASK_KEY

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
    "retained_tasks",
    "qc_until_stable",
]
N_TRIALS = 100


class QueryIntercepted(Exception):
    """Raised to abort a query and capture its intermediate DataFrame."""


def make_log_rows(run_id, worker_id, exp_id, screens):
    defaults = {
        "run_id": run_id,
        "worker_id": worker_id,
        "exp_id": exp_id,
        "block_duration": 500,
    }
    rows = [{"trial_id": "fmri_trigger_wait"}, *screens]
    return [
        {**defaults, "row_idx": n, "time_elapsed": 1000 * n, **row}
        for n, row in enumerate(rows)
    ]


@pytest.fixture(autouse=True)
def narrow_tasks(spark):
    with settings(spark, {TASK_BYTES: "500000"}):
        yield


@pytest.fixture(scope="module")
def volunteer_folder(data_dir, tmp_path_factory):
    """Write a skewed synthetic study: one subject has 120 runs of a task and three have one each."""
    events, logs = [], []
    for n, subject in enumerate(["s1"] * 120 + ["s2", "s3", "s4"]):
        key_presses = (89 if (n + trial) % 7 == 0 else 71 for trial in range(N_TRIALS))
        trials = [
            {"trial_id": "stim", "key_press": key, "correct_response": 71}
            for key in key_presses
        ]
        event_rows = [{**trial, "trial_type": "congruent"} for trial in trials]
        events += make_run_events(subject, "stroop", event_rows, str(n))
        screens = [{**trial, "condition": "congruent"} for trial in trials]
        logs += make_log_rows(
            f"raw/{n}/{subject}_stroop.csv", subject, "stroop", screens
        )
    folder = tmp_path_factory.mktemp("volunteer")
    return str(
        write_study(folder, data_dir / "sf0.001", task_events=events, trial_logs=logs)
    )


def spy_on_method(monkeypatch, target_class, method_name):
    """Patch a method and return a list that records each call's (input DataFrame, result)."""
    original_method = getattr(target_class, method_name)
    calls = []

    def record_call(self, df, /, *args, **kwargs):
        calls.append((df, result := original_method(self, df, *args, **kwargs)))
        return result

    monkeypatch.setattr(target_class, method_name, record_call)
    return calls


@pytest.mark.parametrize("name", SCORING_QUERIES)
def test_skewed_subject_is_not_scored_in_a_single_partition(
    spark, volunteer_folder, monkeypatch, name
):
    original_together = Groups.together

    def intercept_subject_task_groups(groups, df):
        if groups.keys == list(SUBJECT_TASK_KEY):
            raise QueryIntercepted(df)
        return original_together(groups, df)

    monkeypatch.setattr(Groups, "together", intercept_subject_task_groups)
    with pytest.raises(QueryIntercepted) as exc_info:
        discover_queries()[name](spark, volunteer_folder)
    unsliced_counts = dict(
        exc_info.value.args[0].groupBy("worker_id").count().collect()
    )
    assert unsliced_counts == dict.fromkeys(["s2", "s3", "s4"], N_TRIALS)


def test_sorting_slices_scales_partition_count(spark, volunteer_folder, monkeypatch):
    calls = spy_on_method(monkeypatch, SlicedGroups, "annotate")
    verdicts = discover_queries()["study_end_to_end"](spark, volunteer_folder)
    assert_same_rows(verdicts, run_reference_sql(volunteer_folder, "study_end_to_end"))
    assert calls and all(
        result.rdd.getNumPartitions() > n_tasks(spark) for _, result in calls
    )


@pytest.fixture(scope="module")
def long_run_folder(data_dir, tmp_path_factory):
    """Write a synthetic study with runs of 6,000 and 10 cue-stimulus pairs, plus some duplicate rows."""
    logs = []
    for subject, n_cues in (("s1", 6000), ("s2", 10)):
        screens = [
            {"trial_id": trial_id, "block_duration": 100 + n % 800}
            for n in range(n_cues)
            for trial_id in ("cue", "stim")
        ]
        logs += make_log_rows(
            f"raw/0/{subject}_twoByTwo.csv", subject, "twobytwo", screens
        )
    folder = tmp_path_factory.mktemp("long-run")
    return str(write_study(folder, data_dir / "sf0.001", trial_logs=logs + logs[::50]))


def test_deduplicating_large_run_scales_partition_count(
    spark, long_run_folder, monkeypatch
):
    calls = spy_on_method(monkeypatch, SlicedGroups, "distinct")
    events = discover_queries()["build_events_corrected"](spark, long_run_folder)
    assert_same_rows(
        events, run_reference_sql(long_run_folder, "build_events_corrected")
    )
    assert calls and all(
        result.rdd.getNumPartitions() > n_tasks(spark) for _, result in calls
    )


def test_hot_key_is_deduplicated_within_each_input_partition(spark):
    duplicates = spark.range(8000, numPartitions=8).selectExpr(
        "'run' AS run_id", "0L AS row_idx"
    )
    windows = SlicedGroups(["run_id"], ["row_idx"], n_slices=16, n_partitions=16)
    assert (windows.thin(duplicates).count(), windows.distinct(duplicates).count()) == (
        8,
        1,
    )


def test_cue_pairing_distributes_large_run_across_partitions(
    spark, long_run_folder, monkeypatch
):
    calls = spy_on_method(monkeypatch, TaskFeatures, "pair_cues")
    derived = discover_queries()["derive_task_columns"](spark, long_run_folder)
    assert_same_rows(derived, run_reference_sql(long_run_folder, "derive_task_columns"))
    _, paired = calls[-1]
    partition_sizes = (
        paired.where("worker_id = 's1'")
        .select("_cue_duration")
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert sum(partition_sizes) == 12_001 and max(partition_sizes) < 1000


def test_counting_large_subject_task_group_scales_partition_count(
    spark, volunteer_folder, monkeypatch
):
    calls = spy_on_method(monkeypatch, SlicedGroups, "annotate")
    cells = discover_queries()["cell_status"](spark, volunteer_folder)
    assert_same_rows(cells, run_reference_sql(volunteer_folder, "cell_status"))
    assert calls and calls[0][0].rdd.getNumPartitions() > n_tasks(spark)


def test_truncated_groups_are_rescored_without_rescanning_source_events(
    spark, data_dir, tmp_path, monkeypatch
):
    def make_trials(key_presses):
        return [
            {"trial_type": "congruent", "key_press": key, "correct_response": 71}
            for key in key_presses
        ]

    events = [
        row
        for n in range(1, 200)
        for row in make_run_events(f"s{n}", "stroop", make_trials([71] * 10))
    ]
    events += make_run_events("s0", "stroop", make_trials([-1] * 3 + [71] * 7))
    write_study(tmp_path, data_dir / "sf0.001", task_events=events)
    original_pair_profiles = screening.pair_profiles
    reads_source = []

    def spy_pair_profiles(cohort, rules, with_cuts):
        reads_source.append(
            any("task_events" in path for path in cohort.events.inputFiles())
        )
        return original_pair_profiles(cohort, rules, with_cuts)

    monkeypatch.setattr(screening, "pair_profiles", spy_pair_profiles)
    truncations = discover_queries()["qc_until_stable"](spark, str(tmp_path)).collect()
    assert truncations == [("s0", "stroop", 10, 7, 1, 1)]
    assert reads_source == [True, False]
