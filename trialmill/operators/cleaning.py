"""The first pass of the ETL: from raw screens to the trials of accepted, repaired runs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from trialmill import tasks
from trialmill.functions.sql import assign, identifier, is_in, literal, translate
from trialmill.functions.text import to_score
from trialmill.operators import runs
from trialmill.operators.columns import any_not_null, drop_columns, payload_columns
from trialmill.operators.features import TaskFeatures
from trialmill.scale.groups import transform_per_run
from trialmill.scale.lookups import broadcast_if_small
from trialmill.scale.windows import Windows
from trialmill.settings import EtlOptions
from trialmill.sources.study import Study
from trialmill.tasks import TaskCatalog

# Screens that the scanner set-up adds to every task.
SCANNER_SCREENS = (
    "fmri_response_test",
    "fmri_scanner_wait",
    "fmri_trigger_wait",
    "fmri_buffer",
    "scanner_wait",
    "scanner_rest",
    "end",
)
_MAY_BE_TRIAL = (
    f"NOT trial_type <=> 'text' AND NOT {is_in('trial_id', SCANNER_SCREENS)}"
)

# The card game logs the id of its desktop version.
SCANNER_EXP_IDS = {"columbia_card_task_hot": "columbia_card_task_fmri"}
_SCANNER_ID = translate("experiment_exp_id", SCANNER_EXP_IDS, "experiment_exp_id")

# The tasks whose derived columns need no catalog, by their ids in the scanner.
DERIVED_FEATURE_TASKS = {
    "columbia_card_task_fmri": tasks.CARDS,
    "motor_selective_stop_signal": tasks.MOTOR_STOP,
    "stop_signal": tasks.STOP,
    "twobytwo": tasks.SWITCHING,
    "ward_and_allport": tasks.TOWER,
}

# Bookkeeping columns that cleaned logs leave out.
BOOKKEEPING_COLUMNS = (
    "view_history",
    "stimulus",
    "trial_index",
    "internal_node_id",
    "test_start_block",
    "exp_id",
    "trigger_times",
    "subject",
)

# Columns that generic cleaning leaves out by default. Events cannot be built without some of them.
GENERIC_DROP_COLUMNS = (
    "view_history",
    "trial_index",
    "internal_node_id",
    "stim_duration",
    "block_duration",
    "feedback_duration",
    "timing_post_trial",
    "test_start_block",
    "exp_id",
)

# What the steps that need whole runs read of a row. All other columns only pass through them.
_RUN_COLUMNS = (
    *runs.CONTEXT_INPUT_COLUMNS,
    *(
        "trial_type",
        "stim_duration",
        "key_press",
        "correct_response",
        "correct",
        "condition",
    ),
    *(
        "num_cards",
        "num_loss_cards",
        "num_click_in_round",
        "gain_amount",
        "loss_amount",
    ),
    *("problem_id", "_repair"),
)
_PACKED = "_packed"


@dataclass(frozen=True)
class EtlRules:
    """What the ETL knows of a study besides its logs."""

    catalog: TaskCatalog
    repairs: DataFrame
    drop_rules: DataFrame
    codebook: DataFrame
    options: EtlOptions = EtlOptions()

    @classmethod
    def of(cls, study: Study, options: EtlOptions = EtlOptions()) -> EtlRules:
        tables = (
            study[name] for name in ("run_repairs", "drop_rules", "survey_codebook")
        )
        return cls(study.catalog, *tables, options)

    @cached_property
    def features(self) -> TaskFeatures:
        return TaskFeatures(self.options)

    @cached_property
    def dropped_screens(self) -> DataFrame:
        return _screen_lookup(self.drop_rules)

    @cached_property
    def questions(self) -> DataFrame:
        return broadcast_if_small(self.codebook.select("item_text", "item_position"))

    def candidates(self, logs: DataFrame) -> DataFrame:
        """An accepted run has its task's label in its path, so others need not leave the scan."""
        labels = (
            entry.label for entry in self.catalog if entry.task in self.options.tasks
        )
        return logs.where(
            " OR ".join(f"contains(run_id, {literal(x)})" for x in labels) or "false"
        )

    def verdicts_of(
        self, logs: DataFrame, apply: Callable[..., DataFrame] | None = None
    ) -> DataFrame:
        """``validate_runs``, less the accepted runs of tasks that are not processed."""
        verdicts = runs.validate_runs(logs, self.repairs, self.catalog, apply)
        return verdicts.where(f"status != 'ok' OR {is_in('task', self.options.tasks)}")


def _screen_lookup(drop_rules: DataFrame) -> DataFrame:
    return broadcast_if_small(
        drop_rules.selectExpr("exp_id AS experiment_exp_id", "trial_id")
    )


def _drop_screens(rows: DataFrame, screens: DataFrame) -> DataFrame:
    return rows.join(screens, ["experiment_exp_id", "trial_id"], "left_anti")


def _prepare_accepted_screens(
    rows: DataFrame, windows: Windows, rules: EtlRules
) -> DataFrame:
    rows = runs.repair_keys(runs.attach_repairs(rows, windows, rules.repairs))
    rows = runs.add_run_context(
        rows, windows, rules.features.context, rules.features.later_context
    )
    rows = runs.repair_clock(runs.add_run_status(rows, rules.catalog))
    rows = rows.where(f"status = 'ok' AND {is_in('task', rules.options.tasks)}")
    rows = assign(rows, experiment_exp_id=_SCANNER_ID).drop(
        "status", *runs.WORKING_COLUMNS
    )
    return rules.features.pair_cues(rows, windows)


def select_trials(rows: DataFrame, windows: Windows, rules: EtlRules) -> DataFrame:
    """The part of cleaning that needs whole runs. ``finish_columns`` completes its rows."""
    rows = _prepare_accepted_screens(rows, windows, rules).where(_MAY_BE_TRIAL)
    return _drop_screens(rows, rules.dropped_screens)


def mark_trials(rows: DataFrame, windows: Windows, rules: EtlRules) -> DataFrame:
    """Every row with its repaired time, its run's ``task`` and ``status``, and ``is_trial``."""
    rows = runs.add_run_context(
        runs.attach_repairs(rows, windows, rules.repairs), windows
    )
    rows = assign(
        runs.repair_clock(runs.add_run_status(rows, rules.catalog)),
        experiment_exp_id=_SCANNER_ID,
    )
    listed = assign(_screen_lookup(rules.drop_rules.distinct()), _listed="true")
    marked = rows.join(listed, ["experiment_exp_id", "trial_id"], "left")
    marked = assign(marked, is_trial=f"{_MAY_BE_TRIAL} AND _listed IS NULL")
    return marked.drop("_listed", *runs.WORKING_COLUMNS)


def pack_columns(logs: DataFrame, unused: Iterable[str] = ()) -> DataFrame:
    """Make one value of the columns that no window reads, for a job that writes all but ``unused``.

    Every sort and window then copies one block of bytes in place of dozens of mostly empty cells.
    """
    packed = logs.drop(*_RUN_COLUMNS, *BOOKKEEPING_COLUMNS, *unused).columns
    cells = ", ".join(map(identifier, packed))
    return assign(logs, **{_PACKED: f"array(struct({cells}))"}).drop(*packed)


def finalise_columns(rows: DataFrame, rules: EtlRules) -> DataFrame:
    """The part of cleaning that needs one row. It comes last, to keep windows narrow."""
    if _PACKED in rows.columns:
        rows = rows.selectExpr(f"* EXCEPT ({_PACKED})", f"inline_outer({_PACKED})")
    return drop_columns(rules.features.derive(rows), BOOKKEEPING_COLUMNS)


def clean(rows: DataFrame, windows: Windows, rules: EtlRules) -> DataFrame:
    """The step behind ``clean_logs``."""
    return finalise_columns(select_trials(rows, windows, rules), rules)


def task_features(logs: DataFrame, rules: EtlRules) -> DataFrame:
    """Every screen of the accepted runs, repaired and with its task's derived columns."""
    screens = transform_per_run(
        rules.candidates(logs), partial(_prepare_accepted_screens, rules=rules)
    )
    return finalise_columns(screens, rules)


def clean_logs(logs: DataFrame, rules: EtlRules) -> DataFrame:
    """``task_features`` without the screens that are not trials."""
    return transform_per_run(rules.candidates(logs), partial(clean, rules=rules))


def clean_any_logs(
    logs: DataFrame,
    drop_rules: DataFrame,
    columns: Sequence[str] = GENERIC_DROP_COLUMNS,
    derive: bool = False,
) -> DataFrame:
    """Clean logs of any task, also one without events. No run is validated or repaired.

    Removes the task's listed screens, then ``columns``, then rows with nothing left in them. With
    ``derive``, ``correct`` first becomes a number and the known tasks get their derived columns.
    """
    features = TaskFeatures(EtlOptions(tasks=tuple(DERIVED_FEATURE_TASKS.values())))
    derived = {"correct", *features.names} if derive else set()

    def steps(rows: DataFrame, windows: Windows) -> DataFrame:
        if not derive:
            return runs.read_exp_id(rows, windows)
        rows = runs.read_exp_id(rows, windows, features.context, features.later_context)
        rows = assign(rows, experiment_exp_id=_SCANNER_ID, correct=to_score("correct"))
        rows = features.pair_cues(rows, windows)
        rows = assign(rows, task=translate("experiment_exp_id", DERIVED_FEATURE_TASKS))
        return features.derive(rows).drop("task")

    # Decided before the shuffle, so that only the columns that a caller reads go through it.
    untouched = payload_columns(drop_columns(logs, [*columns, *derived]))
    rows = transform_per_run(assign(logs, _filled=any_not_null(untouched)), steps)
    rows = rows.where(
        f"_filled OR {any_not_null(sorted(derived - set(columns)))}"
    ).drop("_filled")
    return drop_columns(_drop_screens(rows, _screen_lookup(drop_rules)), columns)
