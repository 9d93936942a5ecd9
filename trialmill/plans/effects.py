"""Check whether each task shows its expected effect in the cohort, before and after quality control."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, literal, aliased_columns, text_array
from trialmill.functions.stats import t_critical
from trialmill.operators.behavior import CONTRASTS, condition_contrasts
from trialmill.plans.behavior_qc import QualityControl
from trialmill.sinks.outputs import Output

# At or below this standard deviation (in seconds), effects count as constant and give null statistics.
MIN_SD = 1e-6
COHORTS = ("all", "retained")

_EFFECT_KEYS = ["cohort", "contrast"]


def summarise_effects(effects: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute each contrast's effect size and confidence interval in both cohorts, even if empty.

    Subjects with an ``effect`` are weighted equally. The interval is Student's t for the mean effect.
    """
    cohorts = effects.sparkSession.sql(
        f"SELECT explode({text_array(COHORTS)}) AS cohort"
    )
    expected_groups = assign(cohorts, contrast=f"explode({text_array(CONTRASTS)})")
    aggregations = aliased_columns(
        n_subjects="count(effect)",
        mean_first="avg(mean_first)",
        mean_second="avg(mean_second)",
        mean_effect="avg(effect)",
        sd_effect="stddev_samp(effect)",
    )
    summary = (
        effects.where("effect IS NOT NULL")
        .unionByName(expected_groups, allowMissingColumns=True)
        .groupBy(*_EFFECT_KEYS)
        .agg(*aggregations)
    )
    stddev = f"IF(sd_effect > {literal(MIN_SD)}, sd_effect, NULL)"
    margin_of_error = f"{t_critical('n_subjects - 1', confidence)} * {stddev} / sqrt(nullif(n_subjects, 0))"
    return assign(
        summary,
        cohens_d=f"mean_effect / {stddev}",
        t_value=f"mean_effect / {stddev} * sqrt(n_subjects)",
        ci_low=f"mean_effect - {margin_of_error}",
        ci_high=f"mean_effect + {margin_of_error}",
    )


def report_effects(
    qc: QualityControl, output: Output, confidence: float = 0.95
) -> DataFrame:
    """Write ``subject_effects``, then write and return the ``report`` that summarises them."""
    before_qc, after_qc = (
        condition_contrasts(cohort).select(*aliased_columns(cohort=literal(name)), "*")
        for name, cohort in zip(COHORTS, (qc.screening.cohort, qc.retained_cohort()))
    )
    with output.publish() as version:
        effects = version.write_table("subject_effects", before_qc.union(after_qc))
        return version.write_report(
            "report", summarise_effects(effects, confidence), _EFFECT_KEYS
        )
