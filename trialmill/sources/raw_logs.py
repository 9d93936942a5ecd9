"""Parse raw trial logs, stored as one CSV file per run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.functions import paths
from trialmill.functions.sql import aliased_columns, text_array
from trialmill.sources.delimited import Dialect, Quoting, read_records, split_files
from trialmill.sources.deliveries import get_latest_files
from trialmill.sources.schemas import LOG_PAYLOAD_SCHEMA

RAW_CSV = Dialect(
    ",",
    Quoting.ANYWHERE,
    null_texts=("", "NA", "N/A", "n/a", "null", "NULL", "nan", "NaN"),
)

# Columns that the ETL requires in every log.
REQUIRED_COLUMNS = (
    "block_duration",
    "exp_id",
    "key_press",
    "rt",
    "stim_duration",
    "time_elapsed",
    "trial_id",
)


def parse_raw_files(deliveries: DataFrame) -> DataFrame:
    """Parse the latest version of each log.

    Pass the result to ``extract_log_rows`` and ``get_unreadable_files``.
    """
    return parse_latest_logs(get_latest_files(deliveries, RAW_CSV))


def parse_latest_logs(files: DataFrame) -> DataFrame:
    """Parse logs from ``get_latest_files``, passing their metadata columns through to each row."""
    return read_records(
        files, RAW_CSV, LOG_PAYLOAD_SCHEMA, files.drop("content", "first_row").columns
    )


def extract_log_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per screen from the readable logs.

    The path is used as the run ID, and the subject ID is parsed from the file name.
    """
    return parsed.where("row_idx IS NOT NULL").selectExpr(
        "path AS run_id",
        "row_idx",
        f"{paths.subject_part(paths.file_name('path'))} AS worker_id",
        "* EXCEPT (path, row_idx, status)",
    )


def build_file_manifest(deliveries: DataFrame) -> DataFrame:
    """Summarize each delivered log before the ETL: version count, output names and validation results."""
    version_counts = deliveries.groupBy("path").agg(
        *aliased_columns(n_versions="count(DISTINCT received_at)")
    )
    header = "transform(header, name -> lower(name))"
    missing_cols = f"array_except({text_array(REQUIRED_COLUMNS)}, {header})"
    agg_exprs = aliased_columns(
        status="max(status)",
        n_records="sum(IF(status = 'ok', size(records), NULL))",
        missing_columns=f"max(IF(status = 'ok', {missing_cols}, NULL))",
    )
    file_stats = (
        split_files(get_latest_files(deliveries, RAW_CSV), RAW_CSV)
        .groupBy("path")
        .agg(*agg_exprs)
    )
    return file_stats.join(version_counts, "path", "left").select(
        "path",
        "n_versions",
        *aliased_columns(
            worker_id=paths.subject_part(paths.stem("path")),
            label=paths.label_part(paths.stem("path")),
            cleaned_name=paths.output_name("path", paths.CLEANED_SUFFIX),
            events_name=paths.output_name("path", paths.EVENTS_SUFFIX),
        ),
        "status",
        "n_records",
        "missing_columns",
    )
