"""Descriptive statistics for the released events, beyond the pass/fail quality checks."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from trialmill import tasks
from trialmill.functions.sql import assign, literal, aliased_columns, named_struct
from trialmill.functions.stats import pearson, strict_limit
from trialmill.operators.cohort import Cohort
from trialmill.operators.events import QUESTION_ID
from trialmill.operators.scores import ANSWER_OPTIONS
from trialmill.scale.groups import transform_per_run
from trialmill.scale.iteration import (
    Recurrence,
    build_iteration_groups,
    iterate_until_converged,
)
from trialmill.scale.lookups import broadcast_if_small
from trialmill.scale.repeats import count_where, mean_of, tally
from trialmill.scale.windows import PrecedingMax, RunningSum, Windows
from trialmill.tasks import SUBJECT_TASK_KEY

# Times are logged in whole milliseconds, so overlaps under half a millisecond are ignored.
OVERLAP_TOLERANCE = 0.0005


class Contrast(NamedTuple):
    """Two conditions of a task to compare, and the column that identifies them."""

    task: str
    column: str
    first: str
    second: str


CONTRASTS = {
    "stroop_effect": Contrast(tasks.STROOP, "trial_type", "incongruent", "congruent"),
    "ant_conflict": Contrast(
        tasks.ATTENTION, "flanker_type", "incongruent", "congruent"
    ),
    "ant_orienting": Contrast(tasks.ATTENTION, "cue", "double", "spatial"),
    "dpx_expectancy": Contrast(tasks.EXPECTANCY, "trial_type", "AY", "BX"),
    "task_switch_cost": Contrast(
        tasks.SWITCHING, "switch_type", "task_switch", "cue_switch"
    ),
    "cue_switch_cost": Contrast(
        tasks.SWITCHING, "switch_type", "cue_switch", "cue_stay"
    ),
}


def condition_contrasts(
    cohort: Cohort, contrasts: dict[str, Contrast] = CONTRASTS
) -> DataFrame:
    """Compute each subject's ``effect``: mean response time in the first condition minus the second."""

    def mean_rt_expr(column: str, level: str) -> str:
        return f"avg(IF({column} = {literal(level)}, response_time, NULL))"

    contrast_structs = (
        named_struct(
            contrast=literal(name),
            of_task=literal(contrast.task),
            mean_first=mean_rt_expr(contrast.column, contrast.first),
            mean_second=mean_rt_expr(contrast.column, contrast.second),
        )
        for name, contrast in contrasts.items()
    )
    return (
        cohort.of_tasks(*(contrast.task for contrast in contrasts.values()))
        .rows("response_time", *(contrast.column for contrast in contrasts.values()))
        .groupBy(*SUBJECT_TASK_KEY)
        .agg(*aliased_columns(contrasts=f"array({', '.join(contrast_structs)})"))
        .selectExpr(*SUBJECT_TASK_KEY, "inline(contrasts)")
        .where("task = of_task")
        .selectExpr("* EXCEPT (task, of_task)", "mean_first - mean_second AS effect")
    )


def scale_scores(cohort: Cohort, codebook: DataFrame) -> DataFrame:
    """Compute each subject's mean response per questionnaire scale. No items are reverse-scored."""
    scale_lookup = broadcast_if_small(
        codebook.selectExpr(f"{QUESTION_ID} AS trial_type", "scale_name")
    )
    items_df = cohort.of_tasks(tasks.QUESTIONNAIRE).events.join(
        scale_lookup, "trial_type"
    )
    answer_expr = f"IF(coded_response BETWEEN {ANSWER_OPTIONS[0]} AND {ANSWER_OPTIONS[-1]}, coded_response, NULL)"
    return (
        tally(items_df, "worker_id", "scale_name", answer=answer_expr)
        .groupBy("worker_id", "scale_name")
        .agg(
            *aliased_columns(
                n_shown="sum(n)",
                n_answered=count_where("answer IS NOT NULL"),
                mean_response=mean_of("answer"),
            )
        )
    )


def event_timing_audit(events: DataFrame) -> DataFrame:
    """Count each run's events with missing, negative, out-of-order or overlapping times."""

    def count_timing_issues(df: DataFrame, windows: Windows) -> DataFrame:
        df = windows.annotate(
            df,
            last_timed=PrecedingMax("IF(ends IS NULL, NULL, struct(row_idx, onset))"),
            latest_end=PrecedingMax("ends"),
        )
        is_overlapping = f"latest_end - onset > {literal(OVERLAP_TOLERANCE)}"
        return df.groupBy("run_id").agg(
            *aliased_columns(
                n_events="count(*)",
                n_untimed="count_if(ends IS NULL)",
                n_negative_onset="count_if(ends IS NOT NULL AND onset < 0)",
                n_negative_duration="count_if(ends IS NOT NULL AND duration < 0)",
                n_out_of_order="count_if(ends IS NOT NULL AND onset < last_timed.onset)",
                n_overlapping=f"count_if(ends IS NOT NULL AND {is_overlapping})",
                last_end="max(ends)",
            )
        )

    timings_df = events.selectExpr(
        "run_id", "row_idx", "onset", "duration", "onset + duration AS ends"
    )
    return transform_per_run(timings_df, count_timing_issues)


def split_half_reliability(cohort: Cohort) -> DataFrame:
    """Compute the split-half reliability of mean response time for each task.

    Correlates the means of odd and even responses across subjects, then corrects the correlation
    to the full test length with the Spearman-Brown formula.
    """

    def compute_half_means(df: DataFrame, windows: Windows) -> DataFrame:
        odd_mean, even_mean = (
            f"avg(IF(place % 2 = {parity}, rt, NULL))" for parity in (1, 0)
        )
        numbered_df = windows.annotate(df, place=RunningSum("1"))
        return numbered_df.groupBy(*SUBJECT_TASK_KEY).agg(
            *aliased_columns(odd=odd_mean, even=even_mean)
        )

    correlation = f"IF(count(*) >= 3, {pearson('odd', 'even')}, NULL)"
    task_correlations = (
        cohort.where("response_time IS NOT NULL")
        .in_order(compute_half_means, rt="response_time")
        .where("even IS NOT NULL")
        .groupBy("task")
        .agg(*aliased_columns(n_subjects="count(*)", half_correlation=correlation))
    )
    spearman_brown = "2 * half_correlation / (1 + half_correlation)"
    return assign(
        task_correlations,
        reliability=f"IF(half_correlation > 0, {spearman_brown}, NULL)",
    )


def _trimming_recurrence(sd_limit: float) -> Recurrence:
    """Build the recurrence for iterative outlier trimming.

    Only extreme values are removed, so the retained values form a range from ``low`` to ``high``.
    Deviations are summed around ``centre``, the previous iteration's mean. If that is too far from
    the current mean for a numerically stable variance, the iteration only updates the centre.
    """
    shift = "(totals.linear / totals.n)"
    mean = f"least(greatest(state.centre + {shift}, totals.least), totals.most)"
    variance = f"greatest(totals.square / totals.n - pow({shift}, 2), 0)"
    max_deviation = f"{strict_limit(literal(sd_limit))} * sqrt({variance})"
    is_stable = f"(pow({shift}, 2) <= 1e4 * {variance} OR {mean} = state.centre)"
    should_trim = f"({is_stable} AND (totals.least < {mean} - {max_deviation} OR totals.most > {mean} + {max_deviation}))"
    return Recurrence(
        start=named_struct(
            centre="0D",
            low="double('-Infinity')",
            high="double('Infinity')",
            n_kept="0L",
            n_passes="0",
            done="false",
        ),
        view="IF(item >= state.low AND item <= state.high, item, NULL)",
        totals={
            "n": ("sum", "IF(view IS NULL, 0D, 1D)"),
            "linear": ("sum", "coalesce(view - state.centre, 0D)"),
            "square": (
                "sum",
                "coalesce((view - state.centre) * (view - state.centre), 0D)",
            ),
            "least": ("min", "view"),
            "most": ("max", "view"),
        },
        advance=named_struct(
            centre=mean,
            low=f"IF({should_trim}, greatest(state.low, {mean} - {max_deviation}), state.low)",
            high=f"IF({should_trim}, least(state.high, {mean} + {max_deviation}), state.high)",
            n_kept="bigint(totals.n)",
            n_passes=f"state.n_passes + int({should_trim})",
            done=f"{is_stable} AND NOT {should_trim}",
        ),
    )


def trim_response_times(cohort: Cohort, sd_limit: float = 3.0) -> DataFrame:
    """Trim each subject-task pair's response times until none lie beyond ``sd_limit`` standard deviations."""
    valid_cohort = cohort.where("response_time IS NOT NULL")
    groups = build_iteration_groups(valid_cohort.events, SUBJECT_TASK_KEY)
    return iterate_until_converged(
        valid_cohort.values(item="response_time"),
        groups,
        _trimming_recurrence(float(sd_limit)),
    ).select(
        *SUBJECT_TASK_KEY,
        *aliased_columns(
            n_values="n_items",
            n_kept="state.n_kept",
            n_rounds="state.n_passes",
            mean_rt="state.centre",
        ),
    )
