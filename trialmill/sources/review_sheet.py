"""Parse the manually maintained spreadsheet of visual scan quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.functions.sql import literal, aliased_columns, translate
from trialmill.sources.delimited import read_records
from trialmill.sources.deliveries import get_latest_files
from trialmill.sources.raw_logs import RAW_CSV
from trialmill.sources.schemas import TABLE_SCHEMAS
from trialmill.tasks import TOWER

SCAN_FAILED = "MRIQC_fail"

_IS_FAILED = "good_on_final_check = 'no'"
_HAS_SUBJECT_AND_TASK = "subject IS NOT NULL AND task IS NOT NULL"


def read_review_sheets(deliveries: DataFrame) -> DataFrame:
    """Parse CSV exports of the review sheets into ``scan_reviews`` rows.

    An unreadable sheet fails the job, since skipping it would leave failed scans unflagged.
    """
    columns = TABLE_SCHEMAS["scan_reviews"]
    parsed = read_records(
        get_latest_files(deliveries, RAW_CSV), RAW_CSV, columns, ["path"]
    )
    return parsed.where(
        """IF(status = 'ok', row_idx IS NOT NULL,
              raise_error(concat('unreadable review sheet ', path, ': ', status)))"""
    ).select(*columns)


def build_failed_scan_flags(reviews: DataFrame) -> DataFrame:
    """Build an exclusion flag for each failed scan review. Also supports streaming input."""
    return reviews.where(f"{_IS_FAILED} AND {_HAS_SUBJECT_AND_TASK}").select(
        *aliased_columns(
            worker_id="concat('s', string(subject))",
            task=translate("task", {"WATT3": TOWER}, "task"),
            reason=literal(SCAN_FAILED),
        )
    )


def find_unidentified_failures(reviews: DataFrame) -> DataFrame:
    """Return failed scan reviews with a missing subject or task, for manual follow-up."""
    return reviews.where(f"{_IS_FAILED} AND NOT ({_HAS_SUBJECT_AND_TASK})")
