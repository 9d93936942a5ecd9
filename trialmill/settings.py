"""Configuration for the three job types. The defaults reproduce the study's released results."""

from __future__ import annotations

from dataclasses import dataclass

from trialmill.tasks import BEHAVIOR_TASKS


@dataclass(frozen=True)
class EtlOptions:
    """Options for converting raw logs to events.

    tasks: the tasks to process.
    fixed_duration_ms: overrides the stimulus duration. Ignored by the self-paced card and tower
        tasks.
    tower_feedback_ms: the delay between a tower feedback screen and the start of its pause.
    corrected: fix three known bugs. An omission has a null duration instead of -1 ms, a tower
        run's first feedback is also followed by a pause, and risk is measured around the uncentred
        expected value.
    analysis_spelling: write column headers in the case that analysis scripts expect
        (SS_delay, EV, CTI, and unknown columns as logged) instead of lowercase.
    """

    tasks: tuple[str, ...] = BEHAVIOR_TASKS
    fixed_duration_ms: float | None = None
    tower_feedback_ms: float = 1000.0
    corrected: bool = False
    analysis_spelling: bool = False


@dataclass(frozen=True)
class QcRules:
    """Thresholds for behavioural quality control. A value equal to a limit passes.

    outlier_z: the z-score, relative to the cohort, beyond which a score is an outlier.
    streak_length: the number of consecutive omissions that suggests the subject stopped responding.
    tail_omission_share: a tail with a higher omission rate is truncated.
    max_omission_rate: an outlier task with a higher omission rate is excluded.
    max_truncation: a task that loses a larger fraction of its rows is excluded.
    min_stop_rate, max_stop_rate: the accepted range for the rate of successful stops.
    stop_keys: the key codes of a valid stop task. Any other set gives a stop rate of 0.
    max_signal_omission: the maximum omission rate after a signal that should be ignored.
    omitted_go_rt: the response time, in seconds, that may be imputed for an omitted go response.
    cascade_tasks: a subject flagged on this many tasks is excluded from all tasks.
    corrected: fix five known bugs. Omitted go responses count towards the stop-signal reaction
        time, feedback screens and pauses cannot be omissions, only subjects' scores enter the
        outlier pool, stop tasks are truncated at the streak's actual row, and the truncation limit
        applies to every task.
    """

    outlier_z: float = 3.0
    streak_length: int = 3
    tail_omission_share: float = 0.5
    max_omission_rate: float = 0.5
    max_truncation: float = 0.5
    min_stop_rate: float = 0.25
    max_stop_rate: float = 0.75
    stop_keys: tuple[int, ...] = (-1, 71, 89)
    max_signal_omission: float = 0.347
    omitted_go_rt: float = 2.25
    cascade_tasks: int = 5
    corrected: bool = False


@dataclass(frozen=True)
class ScanRules:
    """Inclusive upper limits for a scan's head motion, and the number of histogram bins."""

    max_fd_mean: float = 0.5
    max_dvars_std: float = 1.2
    n_bins: int = 30


@dataclass(frozen=True)
class DriftRules:
    """Drift detection settings for comparing each day's scans with a rolling baseline.

    baseline_days: the number of preceding calendar days in each day's baseline.
    drift_limit: the outlier threshold for a scan, in multiples of the baseline's spread, and the
        drift threshold for a daily median, in standard errors.
    """

    baseline_days: int = 28
    drift_limit: float = 3.0
