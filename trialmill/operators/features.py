"""Task-specific feature columns derived from the raw screen rows.

Some features depend on adjacent rows or on the whole run, so their window columns are computed
before any rows are filtered out. The features are then derived in a single projection in which
each task only updates its own rows, so all tasks can share the same few windows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from trialmill import tasks
from trialmill.functions.sql import assign, assign_by_task, is_in, translate
from trialmill.functions.trials import KEY_IS_CORRECT, OMITTED, expected_value
from trialmill.scale.windows import (
    Lead,
    WindowMeasure,
    Lag,
    RunningSum,
    GroupAggregate,
    Windows,
)
from trialmill.settings import EtlOptions

# Key codes for the two actions in the card task.
DRAW_KEY, END_KEY = 89, 71
CARD_ACTIONS = {DRAW_KEY: "draw_card", END_KEY: "end_round"}

# Flags the fixation screens on which a response was possible.
FIXATION = (
    "IF(trial_id = 'fixation' AND NOT possible_responses <=> 'none', 'none', NULL)"
)

# Tower conditions that only occur in the test stage, regardless of the logged stage.
TOWER_TEST_CONDITIONS = ("PA_with_intermediate", "PA_without_intermediate")


@dataclass(frozen=True)
class FeatureSpec:
    """A task's derived ``columns`` as SQL expressions, and the window measures they depend on.

    Measures in ``later_context`` may reference those in ``context``.
    """

    columns: Mapping[str, str]
    context: Mapping[str, WindowMeasure] = field(default_factory=dict)
    later_context: Mapping[str, WindowMeasure] = field(default_factory=dict)


def _card_features(options: EtlOptions) -> FeatureSpec:
    """Build the card features: action, probabilities, and EV and risk centred on their run means."""
    # Ending a round is a decision about the next card, which the log has not counted yet.
    ends_round = f"int(key_press <=> {END_KEY})"
    cards_left = f"(bigint(num_cards) - num_click_in_round - {ends_round} + 1)"
    p_loss = f"try_divide(num_loss_cards, {cards_left})"
    p_gain = f"(1 - {p_loss})"
    raw_ev = expected_value(p_gain, p_loss)
    ev = f"({raw_ev} - _mean_worth)"
    centre = raw_ev if options.corrected else ev
    variance = f"{p_gain} * pow(gain_amount - {centre}, 2) + {p_loss} * pow(loss_amount - {centre}, 2)"
    # Clicks beyond the deck size give probabilities outside [0, 1], and so a negative variance.
    stddev = f"nanvl(sqrt({variance}), NULL)"
    return FeatureSpec(
        context={
            "_next_screen": Lead("trial_id"),
            "_mean_worth": GroupAggregate(f"avg({raw_ev})"),
        },
        later_context={"_mean_spread": GroupAggregate(f"avg({stddev})")},
        columns={
            "action": translate("key_press", CARD_ACTIONS, "string(key_press)"),
            "total_cards": "IF(_next_screen = 'ITI', double(num_click_in_round), NULL)",
            "num_click_in_round": f"try_add(num_click_in_round, {ends_round})",
            "cards_left": cards_left,
            "loss_probability": p_loss,
            "gain_probability": p_gain,
            "ev": ev,
            "risk": f"{stddev} - _mean_spread",
        },
    )


_STOP_FEATURES = FeatureSpec({"stopped": OMITTED, "correct": KEY_IS_CORRECT})

# Feedback rows take their problem ID and condition from the previous row.
_TOWER_FEATURES = FeatureSpec(
    context={"_problem": Lag("problem_id"), "_condition": Lag("condition")},
    columns={
        "exp_stage": f"IF({is_in('condition', TOWER_TEST_CONDITIONS)}, 'test', exp_stage)",
        "problem_id": "IF(trial_id = 'feedback', _problem, problem_id)",
        "condition": "IF(trial_id = 'feedback', _condition, condition)",
    },
)

_SWITCHING_FEATURES = FeatureSpec(
    context={
        "_n_cues": RunningSum("int(trial_id = 'cue')"),
        "_n_stims": RunningSum("int(trial_id = 'stim')"),
    },
    columns={
        "cti": "IF(trial_id = 'stim', _cue_duration, NULL)",
        "switch_type": """IF(task_switch = 'stay', concat('cue_', coalesce(cue_switch, 'nan')),
                             concat('task_', coalesce(task_switch, 'nan')))""",
        "cue_switch": "IF(task_switch = 'stay', cue_switch, NULL)",
    },
)


class TaskFeatures:
    """Feature definitions for all tasks in ``options``, with their window measures merged."""

    def __init__(self, options: EtlOptions):
        specs = {
            tasks.CARDS: _card_features(options),
            tasks.EXPECTANCY: FeatureSpec({"fixation": FIXATION}),
            tasks.STOP: _STOP_FEATURES,
            tasks.MOTOR_STOP: _STOP_FEATURES,
            tasks.TOWER: _TOWER_FEATURES,
            tasks.SWITCHING: _SWITCHING_FEATURES,
        }
        self._columns: dict[str, Mapping[str, str]] = {}
        self.context: dict[str, WindowMeasure] = {}
        self.later_context: dict[str, WindowMeasure] = {}
        for task in filter(specs.__contains__, options.tasks):
            self._columns[task] = specs[task].columns
            self.context.update(specs[task].context)
            self.later_context.update(specs[task].later_context)

    @property
    def names(self) -> set[str]:
        """The names of the derived columns across all tasks."""
        return {
            name for task_columns in self._columns.values() for name in task_columns
        }

    def pair_cues(self, df: DataFrame, windows: Windows) -> DataFrame:
        """Pair a run's k-th stimulus with its k-th cue, which may not be the most recent cue."""
        if tasks.SWITCHING not in self._columns:
            return df
        # Other screens get a unique key, so a window partition never has more than two rows.
        pair_key = "CASE trial_id WHEN 'cue' THEN _n_cues WHEN 'stim' THEN _n_stims ELSE -1 - row_idx END"
        cue_duration = f"max(IF(trial_id = 'cue', block_duration, NULL)) OVER (PARTITION BY run_id, {pair_key})"
        return assign(windows.gather(df, pair_key), _cue_duration=cue_duration)

    def derive(self, df: DataFrame) -> DataFrame:
        """Add the derived columns and drop the intermediate window columns."""
        df = assign(df, clicked_on_loss_card="double(clicked_on_loss_card)")
        df = assign_by_task(df, self._columns)
        return df.drop(*self.context, *self.later_context, "_cue_duration")
