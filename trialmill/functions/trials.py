"""SQL expressions for classifying trials and subject responses."""

from __future__ import annotations

from trialmill.functions.sql import is_in, case_when
from trialmill.tasks import MOTOR_STOP, STOP

OMITTED = "(key_press <=> -1)"
# A null key press is incorrect even when the correct response is also null.
KEY_IS_CORRECT = "double((key_press = correct_response) <=> true)"

# Trial types of the two stop tasks. In the selective task, only the critical key must be inhibited.
GO_TRIAL = case_when(
    "task",
    {STOP: "trial_type <=> 'go'", MOTOR_STOP: "trial_type <=> 'crit_go'"},
    "false",
)
STOP_TRIAL = case_when(
    "task",
    {
        STOP: is_in("trial_type", ("stop_success", "stop_failure")),
        MOTOR_STOP: is_in("trial_type", ("crit_stop_success", "crit_stop_failure")),
    },
    "false",
)
MOTOR_RESPONSE_TYPES = ("crit_go", "noncrit_signal", "noncrit_nosignal")

# Withholding a response is correct on a stop trial, so it does not indicate disengagement.
RESPONSE_EXPECTED = case_when(
    "task", {STOP: "trial_type <=> 'go'"}, f"NOT {STOP_TRIAL}"
)


def swap_keys(key: str, first: str, second: str) -> str:
    """Swap two key codes, leaving all others unchanged."""
    return f"CASE {key} WHEN {first} THEN {second} WHEN {second} THEN {first} ELSE {key} END"


def expected_value(
    gain_prob: str = "gain_probability", loss_prob: str = "loss_probability"
) -> str:
    """Return the expected value of drawing a card, given the gain and loss probabilities."""
    return f"(gain_amount * {gain_prob} + loss_amount * {loss_prob})"
