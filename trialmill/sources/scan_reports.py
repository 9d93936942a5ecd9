"""Parse image-quality reports, stored as one JSON object per scan."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from trialmill.functions.sql import (
    assign,
    assign_once,
    identifier,
    literal,
    aliased_columns,
    translate,
)
from trialmill.functions.text import finite_or_null
from trialmill.sources.deliveries import get_latest_versions

# Summary metrics for each scan type, and head motion metrics.
ANATOMICAL_METRICS = ("qi_1", "cnr", "efc", "fber", "summary_gm_mean", "snr_total")
FUNCTIONAL_METRICS = ("gsr_y", "dvars_vstd", "fd_mean", "fber", "tsnr", "snr")
MOTION_METRICS = ("fd_mean", "dvars_std")
ALL_METRICS = tuple(
    dict.fromkeys(ANATOMICAL_METRICS + FUNCTIONAL_METRICS + MOTION_METRICS)
)

_SENTINEL_FIELD = "_seal"


def read_scans(reports: DataFrame, metrics: Sequence[str] = ALL_METRICS) -> DataFrame:
    """Parse each scan's latest report into a row with ``status`` and one column per metric.

    A metric must be a finite top-level number; anything else is null. The status is ``ok`` if the
    report is exactly one JSON object, and ``empty`` or ``broken`` otherwise. Reports are parsed
    before deduplication so that only the numbers are shuffled, not the raw text.
    """
    fields = ", ".join(
        f"{identifier(name)}: variant" for name in (*metrics, _SENTINEL_FIELD)
    )
    metric_exprs = {
        name: _finite_number_sql(f"report.{identifier(name)}") for name in metrics
    }
    return _parse_latest_reports(reports, f"struct<{fields}>", **metric_exprs)


def read_all_metrics(reports: DataFrame) -> DataFrame:
    """Like ``read_scans``, but return all metrics in a ``metrics`` map, so no names are needed upfront."""
    numeric_values = (
        f"transform_values(report, (key, found) -> {_finite_number_sql('found')})"
    )
    metrics = f"map_filter({numeric_values}, (key, number) -> number IS NOT NULL)"
    return _parse_latest_reports(reports, "map<string, variant>", metrics=metrics)


def _finite_number_sql(variant: str) -> str:
    is_number = f"schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"IF({is_number}, {finite_or_null(f'try_cast({variant} AS double)')}, NULL)"


def _parse_latest_reports(reports: DataFrame, kind: str, /, **values: str) -> DataFrame:
    # Spark ignores content after the first JSON object, so wrap the report in an array and append a
    # random sentinel. The sentinel is the second element only if the report is one complete object.
    sentinel = uuid.uuid4().hex
    wrapped_json = f"""concat('[', content, ',{{"{_SENTINEL_FIELD}":"{sentinel}"}}]')"""
    parsed = f"from_json({wrapped_json}, {literal(f'array<{kind}>')}, map('allowSingleQuotes', 'false'))"
    report = f"IF(string(get(parsed, 1)['{_SENTINEL_FIELD}']) = '{sentinel}', parsed[0], NULL)"
    is_readable = (
        "CASE WHEN report IS NOT NULL THEN true WHEN content != '' THEN false END"
    )
    versions = assign_once(assign_once(reports, parsed=parsed), report=report).select(
        "path", "received_at", *aliased_columns(readable=is_readable, **values)
    )
    status = translate("readable", {True: "ok", False: "broken"}, "'empty'")
    return assign(get_latest_versions(versions), status=status).drop("readable")
