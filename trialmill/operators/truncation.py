"""Truncate the part of a task in which the subject was not responding.

The decision is based on the first streak of omissions. If most later trials are also omitted, the
subject gave up and the tail is cut. If instead the task begins with the streak, they started late
and the head is trimmed. A plan records the boundary row, so applying it requires no sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trialmill import tasks
from trialmill.functions.bits import NO_ROWS, mask_from_nth_set_bit, members
from trialmill.functions.sql import (
    assign,
    assign_once,
    is_in,
    literal,
    literals,
    case_when,
)
from trialmill.functions.trials import OMITTED, RESPONSE_EXPECTED
from trialmill.operators.cohort import Cohort
from trialmill.scale.repeats import ROWS_PER_SEGMENT, add_preceding_counts
from trialmill.scale.windows import PrecedingMax, GroupAggregate, Windows
from trialmill.settings import QcRules
from trialmill.tasks import SUBJECT_TASK_KEY

# Self-paced puzzles and the questionnaire are never truncated in triage.
UNTRUNCATED_TASKS = (tasks.TOWER, tasks.QUESTIONNAIRE)

# The event flags and segment bitsets that ``mark_truncations`` requires, and the columns it adds.
RESPONSE_MARKS = {"is_due": RESPONSE_EXPECTED, "is_omitted": OMITTED}
RESPONSE_BITSETS = {
    "due": "is_due",
    "omitted": "is_omitted",
    "due_omitted": "is_due AND is_omitted",
}
PLAN_COLUMNS = ("decision", "streak_start", "n_rows", "n_kept", "truncation", "edge")
IS_TRUNCATED = "n_kept < n_rows"

_ROW_POSITION = "struct(run_id, row_idx)"
_IS_RETAINED = f"(_from_edge IS NULL OR IF(_from_edge, {_ROW_POSITION} < edge, {_ROW_POSITION} >= edge))"


def _find_omission_streak(
    segments: DataFrame, windows: Windows, streak_length: str
) -> DataFrame:
    """Add ``streak_start`` by searching each segment's responses as a string (x is an omission)."""
    response_chars = (
        f"transform({members('due')}, bit -> IF(getbit(omitted, bit) = 1, 'x', 'r'))"
    )
    segments = assign_once(segments, responses=f"array_join({response_chars}, '')")
    last_response_pos = "due_before + length(trim(TRAILING 'x' FROM responses))"
    segments = windows.annotate(
        segments,
        answered_before=PrecedingMax(
            f"IF(contains(responses, 'r'), {last_response_pos}, 0)"
        ),
    )
    # A streak may have started in an earlier segment.
    carryover = (
        f"int(least(due_before - coalesce(answered_before, 0), {streak_length} - 1))"
    )
    match_pos = f"nullif(instr(repeat('x', {carryover}) || responses, repeat('x', {streak_length})), 0)"
    streak_start = GroupAggregate(f"min(due_before - {carryover} + {match_pos} - 1)")
    return windows.annotate(segments, streak_start=streak_start)


def mark_truncations(
    segments: DataFrame,
    windows: Windows,
    rules: QcRules,
    streak_length_col: str | None = None,
) -> DataFrame:
    """Add the subject-task pair's ``PLAN_COLUMNS`` and a bitset of ``removed`` rows to each segment.

    ``streak_length_col`` names a column that overrides ``rules.streak_length``.

    Stop trials neither extend nor end a streak. The released results compute the streak's position
    without them but then truncate at that position among all rows, which is too early. Corrected
    rules truncate at the streak itself and compute every rate over the rows that require a response.
    """
    eligible_col, omitted_col = (
        ("due", "due_omitted") if rules.corrected else ("present", "omitted")
    )

    def mask_from_streak_start(bitset_col: str) -> str:
        return mask_from_nth_set_bit(
            bitset_col, f"(streak_start - {bitset_col}_before)"
        )

    def select_by_decision(cut_tail: str, trim_head: str) -> str:
        return case_when(
            "decision", {"cut_tail": cut_tail, "trim_head": trim_head}, NO_ROWS
        )

    segments = add_preceding_counts(segments, windows, "present", *RESPONSE_BITSETS)
    segments = _find_omission_streak(
        segments, windows, streak_length_col or str(rules.streak_length)
    )
    from_first_response = mask_from_nth_set_bit(f"{eligible_col} & ~omitted", "0")
    segments = assign_once(
        segments,
        cut=mask_from_streak_start(eligible_col),
        due_tail=f"due & {mask_from_streak_start('due')}",
        head=f"IF({eligible_col}_before = {omitted_col}_before, ~{from_first_response}, {NO_ROWS})",
    )
    tail_mask = f"IF(task = '{tasks.STOP}', due_tail, {eligible_col} & cut)"
    segments = windows.annotate(
        segments,
        n_rows=GroupAggregate("sum(bit_count(present))"),
        n_due=GroupAggregate("sum(bit_count(due))"),
        n_weighed=GroupAggregate(f"sum(bit_count({eligible_col}))"),
        n_tail=GroupAggregate(f"sum(bit_count({tail_mask}))"),
        n_tail_omitted=GroupAggregate(f"sum(bit_count({tail_mask} & omitted))"),
        n_cut=GroupAggregate("sum(bit_count(present & cut))"),
        n_head=GroupAggregate("sum(bit_count(present & head))"),
        n_weighed_head=GroupAggregate(f"sum(bit_count({eligible_col} & head))"),
        first_cut=GroupAggregate(_first_row("present & cut")),
        first_after_head=GroupAggregate(_first_row("present & ~head")),
    )
    is_tail_unresponsive = (
        f"try_divide(n_tail_omitted, n_tail) > {literal(rules.tail_omission_share)}"
    )
    decision = f"""CASE WHEN streak_start IS NULL THEN 'no_streak'
                        WHEN {is_tail_unresponsive} THEN 'cut_tail'
                        WHEN n_tail = n_due THEN 'trim_head'
                        ELSE 'unchanged' END"""
    return assign(
        assign(segments, decision=decision),
        removed=select_by_decision("cut", "head"),
        n_kept=f"n_rows - {select_by_decision('n_cut', 'n_head')}",
        truncation=f"{select_by_decision('n_tail', 'n_weighed_head')} / greatest(n_weighed, 1)",
        edge=case_when(
            "decision", {"cut_tail": "first_cut", "trim_head": "first_after_head"}
        ),
    )


def _first_row(bitset: str) -> str:
    row_idx = f"stretch * {ROWS_PER_SEGMENT} + get({members(bitset)}, 0)"
    return f"min(IF(({bitset}) = 0, NULL, struct(run_id, {row_idx} AS row_idx)))"


def plan_truncations(
    cohort: Cohort, rules: QcRules = QcRules(), streak_lengths: Sequence[int] = ()
) -> DataFrame:
    """Plan each subject-task pair's truncation, for ``rules.streak_length`` or several lengths.

    ``decision`` is ``no_streak``, ``cut_tail``, ``trim_head`` or ``unchanged``, and ``truncation``
    is the fraction removed. ``streak_start`` is a 0-based index among the rows that require a
    response. ``edge`` is the first row of a cut tail, or the first row after a trimmed head.
    """
    length_literals = literals(streak_lengths or [rules.streak_length])

    def build_plans(segments: DataFrame, windows: Windows) -> DataFrame:
        exploded = assign(segments, streak_length=f"explode(array({length_literals}))")
        marked = mark_truncations(
            exploded, windows.split_by("streak_length"), rules, "streak_length"
        )
        return marked.where("present_before = 0").select(
            *SUBJECT_TASK_KEY, "streak_length", *PLAN_COLUMNS
        )

    return cohort.in_stretches(build_plans, RESPONSE_MARKS, RESPONSE_BITSETS)


def _truncation_boundaries(plans: DataFrame) -> DataFrame:
    return plans.where(IS_TRUNCATED).selectExpr(
        *SUBJECT_TASK_KEY, "edge", "decision = 'cut_tail' AS _from_edge"
    )


def apply_truncations(
    cohort: Cohort, plans: DataFrame, dropped: DataFrame | None = None
) -> Cohort:
    """Filter out the rows that plans from ``plan_truncations`` or ``triage`` mark for removal.

    The same join removes all rows of the ``dropped`` pairs, since no row precedes a null ``edge``.
    """
    boundaries = _truncation_boundaries(plans)
    if dropped is not None:
        dropped_pairs = assign(
            dropped.select(*SUBJECT_TASK_KEY).distinct(), _from_edge="true"
        )
        boundaries = boundaries.join(
            dropped_pairs, SUBJECT_TASK_KEY, "left_anti"
        ).unionByName(dropped_pairs, allowMissingColumns=True)
    events = cohort.pairs.join(cohort.events, boundaries, "left").where(_IS_RETAINED)
    return cohort.with_events(events.drop("edge", "_from_edge"))


def flag_removed_events(
    cohort: Cohort, plans: DataFrame, dropped: DataFrame
) -> DataFrame:
    """Return all events, with ``is_cut`` and ``is_dropped`` set on those ``apply_truncations`` removes."""
    dropped_pairs = assign(
        dropped.select(*SUBJECT_TASK_KEY).distinct(), is_dropped="true"
    )
    events = cohort.pairs.join(
        cohort.events,
        _truncation_boundaries(plans).join(dropped_pairs, SUBJECT_TASK_KEY, "full"),
        "left",
    )
    flagged = assign(
        events, is_cut=f"NOT {_IS_RETAINED} <=> true", is_dropped="is_dropped <=> true"
    )
    return flagged.drop("edge", "_from_edge")


def is_truncation_candidate(rules: QcRules) -> str:
    """Return a SQL predicate on ``omission_rate`` and ``task`` for outliers eligible for truncation."""
    is_responsive = f"omission_rate < {literal(rules.max_omission_rate)}"
    return f"({is_responsive} AND NOT {is_in('task', UNTRUNCATED_TASKS)})"


def triage(outliers: DataFrame, rules: QcRules = QcRules()) -> DataFrame:
    """Assign each outlier pair an ``outcome``, and disable the plans of pairs ineligible for truncation.

    ``outliers`` holds each pair's ``omission_rate`` and plan. The outcome is ``unusable`` if the
    pair is mostly omissions or fully truncated, ``checked`` if its plan applies, else ``skipped``.
    """
    is_unresponsive = f"omission_rate > {literal(rules.max_omission_rate)}"
    is_candidate = is_truncation_candidate(rules)
    return assign(
        outliers,
        outcome=f"""CASE WHEN {is_unresponsive} OR {is_candidate} AND truncation = 1 THEN 'unusable'
                         WHEN {is_candidate} THEN 'checked'
                         ELSE 'skipped' END""",
        truncation=f"CASE WHEN {is_unresponsive} THEN 0 WHEN {is_candidate} THEN truncation END",
        n_kept=f"IF({is_candidate}, n_kept, n_rows)",
    )
