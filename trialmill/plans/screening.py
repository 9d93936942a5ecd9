"""Cohort scoring, outlier detection, truncation and rescoring.

Events are scanned once and materialised as one row per subject-task pair. Every later step is a
projection of that table, joined to a few per-task aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count

from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, is_in, literals, aliased_columns
from trialmill.operators import truncation
from trialmill.operators.cohort import Cohort
from trialmill.operators.exclusions import UNREPORTED_TRUNCATION
from trialmill.operators.outliers import is_outlier, z_scores
from trialmill.operators.profiles import (
    OMISSION_RATE,
    metric,
    pair_profiles,
    explode_profiles,
)
from trialmill.operators.truncation import IS_TRUNCATED, is_truncation_candidate
from trialmill.scale.staging import checkpoint, stage
from trialmill.settings import QcRules
from trialmill.tasks import SUBJECT_TASK_KEY

_IS_HEAD_TRIM = "decision = 'trim_head'"


def score_tasks(cohort: Cohort, rules: QcRules = QcRules()) -> DataFrame:
    """Return one row per subject-task pair and accuracy metric, before truncation."""
    return explode_profiles(checkpoint(pair_profiles(cohort, rules)))


def find_outliers(cohort: Cohort, rules: QcRules = QcRules()) -> DataFrame:
    """Return the ``score_tasks`` rows that are outliers in the cohort, with their z-score as ``z``."""
    standardised = z_scores(
        score_tasks(cohort, rules), with_summary_rows=not rules.corrected
    )
    return standardised.where(is_outlier(rules.outlier_z))


def _add_screening_metrics(
    profiles: DataFrame, scores: DataFrame, rules: QcRules
) -> DataFrame:
    """Add each pair's ``omission_rate``, and its maximum absolute z-score as ``z``."""
    standardised = z_scores(scores, with_summary_rows=not rules.corrected)
    max_z_scores = standardised.groupBy(*SUBJECT_TASK_KEY).agg(
        *aliased_columns(z="max(abs(z))")
    )
    return assign(
        profiles.join(max_z_scores, SUBJECT_TASK_KEY, "left"),
        omission_rate=metric(OMISSION_RATE),
    )


def _apply_cut_decisions(
    profiles: DataFrame, scores: DataFrame, rules: QcRules
) -> DataFrame:
    """Add ``was_cut`` and replace each truncated pair's ``profile`` with its post-truncation profile."""
    should_truncate = f"({is_outlier(rules.outlier_z)} AND {is_truncation_candidate(rules)} AND {IS_TRUNCATED})"
    return assign(
        _add_screening_metrics(profiles, scores, rules),
        was_cut=f"{should_truncate} <=> true",
        profile=f"IF({should_truncate}, cut_profile, profile)",
    )


@dataclass(frozen=True)
class ScreeningPipeline:
    """Pipeline from events to final scores. Each step is computed on first access and then reused.

    Pass ``stored_profiles`` to skip the event scan. They must have been computed with the same rules.
    """

    cohort: Cohort
    rules: QcRules = QcRules()
    stored_profiles: DataFrame | None = None

    @cached_property
    def profiles(self) -> DataFrame:
        if self.stored_profiles is not None:
            return self.stored_profiles
        return checkpoint(pair_profiles(self.cohort, self.rules, with_cuts=True))

    @property
    def subjects(self) -> DataFrame:
        return self.profiles.select("worker_id").distinct()

    @cached_property
    def scores(self) -> DataFrame:
        """Every pair's metrics before truncation."""
        return explode_profiles(self.profiles)

    @cached_property
    def final(self) -> DataFrame:
        """Every pair with its post-truncation ``profile``, which is null if no rows remain."""
        return checkpoint(_apply_cut_decisions(self.profiles, self.scores, self.rules))

    @cached_property
    def _rescored(self) -> DataFrame:
        return explode_profiles(self.final, "was_cut")

    @property
    def final_scores(self) -> DataFrame:
        return self._rescored.drop("was_cut")

    @property
    def triage(self) -> DataFrame:
        """The triage outcome of each pair with an outlier score. Other pairs are never truncated."""
        outlier_pairs = self.final.where(is_outlier(self.rules.outlier_z))
        outlier_pairs = outlier_pairs.select(
            *SUBJECT_TASK_KEY, "omission_rate", *truncation.PLAN_COLUMNS
        )
        return truncation.triage(outlier_pairs, self.rules)

    def score_changes(self) -> DataFrame:
        """Return the final scores with the pre-truncation ``value_before`` and the ``was_cut`` flag."""
        original_scores = self.scores.withColumnRenamed("value", "value_before")
        joined = self._rescored.join(
            original_scores, [*SUBJECT_TASK_KEY, "metric"], "left"
        )
        return joined.select(
            *SUBJECT_TASK_KEY, "metric", "value", "value_before", "was_cut"
        )

    def truncation_audit(self) -> DataFrame:
        """Return each pair's omission rate before and after truncation, plus the reported values.

        The released sheet omits truncation for some tasks. For any other task with an outlier, it
        reports ``overall_omission_rate`` only for triaged pairs.
        With corrected rules, both columns are reported for every pair.
        """
        has_outlier = is_outlier(self.rules.outlier_z)
        pairs = assign(
            truncation.triage(self.final, self.rules),
            rate_before="omission_rate",
            omission_rate=metric(OMISSION_RATE),
            rows_removed="n_rows - coalesce(profile.n_rows, 0)",
            truncation=f"IF({has_outlier}, truncation, NULL)",
        )
        overall_rate_sql = "rate_before"
        truncation_sql = "coalesce(truncation, 0)"
        if not self.rules.corrected:
            triaged_tasks = (
                self.final.where(has_outlier).selectExpr("collect_set(task)").first()[0]
            )
            is_unreported = f"profile IS NULL OR {is_in('task', UNREPORTED_TRUNCATION)}"
            is_skipped = f"truncation IS NULL AND {is_in('task', triaged_tasks)}"
            overall_rate_sql = f"IF({is_unreported}, omission_rate, IF({is_skipped}, NULL, rate_before))"
            truncation_sql = f"IF({is_unreported}, NULL, truncation)"
        report_columns = aliased_columns(
            overall_omission_rate=overall_rate_sql, truncation=truncation_sql
        )
        return pairs.select(
            *SUBJECT_TASK_KEY,
            "rate_before",
            "omission_rate",
            "rows_removed",
            *report_columns,
        )


def sweep_thresholds(
    cohort: Cohort,
    outlier_limits: Sequence[float],
    streak_lengths: Sequence[int],
    rules: QcRules = QcRules(),
) -> DataFrame:
    """Summarise triage outcomes per task for every combination of outlier threshold and streak length.

    All combinations share a single pass over the pairs flagged by the lowest outlier threshold.
    """
    explode_thresholds_sql = (
        f"explode(array({literals(outlier_limits)})) AS outlier_threshold"
    )
    explode_lengths_sql = f"explode(array({literals(streak_lengths)})) AS streak_length"
    profiles = checkpoint(pair_profiles(cohort, rules))
    outlier_pairs = _add_screening_metrics(
        profiles, explode_profiles(profiles), rules
    ).where(is_outlier(min(outlier_limits)))
    outlier_pairs = stage(outlier_pairs.select(*SUBJECT_TASK_KEY, "z", "omission_rate"))
    plans = truncation.plan_truncations(
        cohort.of_pairs(outlier_pairs), rules, streak_lengths
    )
    outcomes = (
        truncation.triage(plans.join(outlier_pairs, SUBJECT_TASK_KEY, "left"), rules)
        .selectExpr("*", explode_thresholds_sql)
        .where(is_outlier("outlier_threshold"))
    )
    grid = profiles.select("task").distinct().selectExpr("task", explode_thresholds_sql)
    return (
        outcomes.unionByName(
            grid.selectExpr("*", explode_lengths_sql), allowMissingColumns=True
        )
        .groupBy("outlier_threshold", "streak_length", "task")
        .agg(
            *aliased_columns(
                n_outlier_pairs="count(worker_id)",
                n_unusable="count_if(outcome = 'unusable')",
                n_cut=f"count_if({IS_TRUNCATED})",
                rows_removed="coalesce(sum(n_rows - n_kept), 0)",
            )
        )
    )


def _compute_trimmed_profiles(
    cohort: Cohort, profiles: DataFrame, rules: QcRules
) -> DataFrame:
    """Precompute each pair's profile and truncation plan after every successive head trim.

    Tail truncation removes everything from the first streak onward, so only a head-trimmed pair
    can be truncated again.
    """
    trimmed_profiles = profiles.where("false")
    while not (
        head_trims := profiles.where(f"{_IS_HEAD_TRIM} AND {IS_TRUNCATED}")
    ).isEmpty():
        # Stage the events, or every iteration would rescan them all, with each earlier join doubling the scans.
        staged_cohort = Cohort.of(stage(cohort.of_pairs(head_trims).events))
        cohort = truncation.apply_truncations(staged_cohort, head_trims)
        profiles = checkpoint(pair_profiles(cohort, rules, with_cuts=True))
        trimmed_profiles = trimmed_profiles.unionByName(profiles)
    return trimmed_profiles


def screen_until_stable(cohort: Cohort, rules: QcRules = QcRules()) -> DataFrame:
    """Repeat screening until no more pairs are truncated, since large outliers mask smaller ones.

    Returns the truncated pairs with the first and last iteration that truncated them. The cohort
    determines only when a pair is truncated, not where, so the iterations do not read events.
    """
    profiles = checkpoint(pair_profiles(cohort, rules, with_cuts=True))
    trimmed_profiles = _compute_trimmed_profiles(cohort, profiles, rules)
    history = []
    for iteration in count(1):
        decisions = _apply_cut_decisions(profiles, explode_profiles(profiles), rules)
        pairs = stage(decisions.select(*profiles.columns, "was_cut"))
        truncated_pairs = pairs.where("was_cut")
        history.append(assign(truncated_pairs, turn=str(iteration)))
        if truncated_pairs.isEmpty():
            break
        pairs = assign(pairs, n_rows="IF(was_cut, n_kept, n_rows)")
        is_head_trimmed = f"was_cut AND {_IS_HEAD_TRIM}"
        updated_profiles = trimmed_profiles.join(
            pairs.where(is_head_trimmed), [*SUBJECT_TASK_KEY, "n_rows"], "left_semi"
        )
        profiles = checkpoint(
            pairs.where(f"NOT ({is_head_trimmed})")
            .drop("was_cut")
            .unionByName(updated_profiles)
        )
    return (
        reduce(DataFrame.unionByName, history)
        .groupBy(*SUBJECT_TASK_KEY)
        .agg(
            *aliased_columns(
                n_rows="max(n_rows)",
                n_kept="min(n_kept)",
                first_round="min(turn)",
                last_round="max(turn)",
            )
        )
    )
