"""Per-subject delay discounting models: the effect of amount and delay on choosing the later reward."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from trialmill.functions.sql import aliased_columns, named_struct
from trialmill.operators.cohort import Cohort
from trialmill.scale.iteration import (
    Recurrence,
    build_iteration_groups,
    iterate_until_converged,
)
from trialmill.tasks import DISCOUNT, SUBJECT_TASK_KEY

PREDICTORS = {
    "intercept": "1D",
    "amount_weight": "ln(large_amount / small_amount)",
    "delay_weight": "ln(1D + later_delay)",
}
_AXES = range(len(PREDICTORS))
_STEP_TOLERANCE = 1e-10


def _newton_step() -> list[str]:
    """Solve the penalised 3 x 3 Newton system by Cramer's rule."""

    def hessian(i: int, j: int) -> str:
        i, j = sorted((i % 3, j % 3))
        return f"(totals.h{i}{j} + 1)" if i == j else f"totals.h{i}{j}"

    def cofactor(i: int, j: int) -> str:
        return f"""({hessian(i + 1, j + 1)} * {hessian(i + 2, j + 2)}
                    - {hessian(i + 1, j + 2)} * {hessian(i + 2, j + 1)})"""

    determinant = " + ".join(f"{hessian(0, j)} * {cofactor(0, j)}" for j in _AXES)
    gradient = [f"(totals.g{j} + state.w{j})" for j in _AXES]
    return [
        f"(({' + '.join(f'{cofactor(i, j)} * {gradient[j]}' for j in _AXES)}) / ({determinant}))"
        for i in _AXES
    ]


def _ridge_logistic_recurrence() -> Recurrence:
    """Build the Newton iteration for L2-regularised logistic regression, with backtracking.

    The step is halved if weights ``w`` give a worse objective than the last accepted weights ``a``.
    Iteration stops when the step is below tolerance or an accepted step does not improve the objective.
    """
    margin = "({})".format(" + ".join(f"state.w{i} * item.x{i}" for i in _AXES))
    penalty = " + ".join(f"pow(state.w{i}, 2)" for i in _AXES)
    objective = f"(totals.loss + ({penalty}) / 2)"
    is_accepted = f"{objective} <= state.objective * (1 + 1e-9)"
    step = _newton_step()
    is_below_tolerance = " AND ".join(
        f"abs({delta}) < {_STEP_TOLERANCE}" for delta in step
    )
    initial_weights = {f"{prefix}{i}": "0D" for prefix in "wa" for i in _AXES}
    accepted_state = named_struct(
        **{f"w{i}": f"state.w{i} - {step[i]}" for i in _AXES},
        **{f"a{i}": f"state.w{i}" for i in _AXES},
        objective=objective,
        done=f"{is_below_tolerance} OR {objective} >= state.objective",
    )
    backtracked_state = named_struct(
        **{f"w{i}": f"(state.w{i} + state.a{i}) / 2" for i in _AXES},
        **{f"a{i}": f"state.a{i}" for i in _AXES},
        objective="state.objective",
        done=f"isnan({objective})",
    )
    return Recurrence(
        start=named_struct(
            **initial_weights, objective="double('Infinity')", done="false"
        ),
        view=named_struct(
            **{f"x{i}": f"item.x{i}" for i in _AXES},
            y="item.y",
            margin=margin,
            p=f"1 / (1 + exp(-{margin}))",
        ),
        totals={
            "loss": (
                "sum",
                "log1p(exp(-abs(view.margin))) + greatest(view.margin, 0) - view.y * view.margin",
            ),
            **{f"g{i}": ("sum", f"(view.p - view.y) * view.x{i}") for i in _AXES},
            **{
                f"h{i}{j}": ("sum", f"view.p * (1 - view.p) * view.x{i} * view.x{j}")
                for i, j in combinations_with_replacement(_AXES, 2)
            },
        },
        advance=f"IF({is_accepted}, {accepted_state}, {backtracked_state})",
    )


def fit_choice_models(cohort: Cohort) -> DataFrame:
    """Fit a logistic regression on ``PREDICTORS`` to each subject's choices.

    The ``objective`` is the negative log-likelihood plus half the sum of squared weights. The L2
    penalty keeps the weights finite for subjects who always make the same choice.
    """
    valid_cohort = cohort.of_tasks(DISCOUNT).where(
        """choice IN ('larger_later', 'smaller_sooner')
           AND small_amount > 0 AND large_amount > 0 AND later_delay >= 0"""
    )
    predictors = {f"x{i}": sql for i, sql in enumerate(PREDICTORS.values())}
    choices = valid_cohort.values(
        item=named_struct(**predictors, y="double(choice = 'larger_later')")
    )
    weights = {name: f"state.w{i}" for i, name in enumerate(PREDICTORS)}
    return iterate_until_converged(
        choices,
        build_iteration_groups(valid_cohort.events, SUBJECT_TASK_KEY),
        _ridge_logistic_recurrence(),
    ).select(
        "worker_id",
        *aliased_columns(n_choices="n_items", **weights, objective="state.objective"),
    )
