"""Attribute stored rows to subjects and remove selected subjects' data from tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.functions import paths
from trialmill.functions.sql import assign, identifier, literal, aliased_columns
from trialmill.scale.groups import Groups
from trialmill.scale.lookups import broadcast_if_small
from trialmill.sources.delimited import split_files
from trialmill.sources.model_files import MODEL_CSV

NO_OWNER = "n/a"
MODEL_FILES = "model_files"


def _subject_id_from_path(path: str) -> str:
    return f"regexp_replace({paths.subject_part(paths.file_name(path))}, '^sub-', '')"


# SQL expression for a row's owner, by table. In model files, ownership is per record.
OWNER_EXPRESSIONS = {
    **dict.fromkeys(
        ("trial_logs", "task_events", "run_repairs", "run_sessions"),
        _subject_id_from_path("run_id"),
    ),
    **dict.fromkeys(
        ("raw_files", "event_files", "scan_reports"), _subject_id_from_path("path")
    ),
    "scan_reviews": "concat('s', subject)",
    "manual_flags": "worker_id",
    MODEL_FILES: MODEL_CSV.text(
        "get(cells, int(array_position(header, 'worker_id')) - 1)"
    ),
}


def with_owner(table_name: str, df: DataFrame) -> DataFrame:
    """Add an ``_owner`` column. For model files, return one row per record of each readable file."""
    if table_name == MODEL_FILES:
        files = split_files(df.select("path", "content"), MODEL_CSV)
        records = "posexplode(IF(status = 'ok', records, NULL)) AS (row_idx, cells)"
        df = files.selectExpr("path", "header", records)
    return assign(
        df, _owner=f"coalesce({OWNER_EXPRESSIONS[table_name]}, {literal(NO_OWNER)})"
    )


class Subjects:
    """A set of subject IDs of any size. Rows match on either ``_owner`` or ``worker_id``."""

    def __init__(self, listed: DataFrame):
        self._listed = listed.select("worker_id").dropna().distinct()
        self._lookup = broadcast_if_small(self._listed)

    def _others(self, df: DataFrame, subject_col: str) -> DataFrame:
        # Null subjects can also cause skew, so give them a sentinel join key that matches no subject.
        df = assign(df, _subject=f"coalesce('=' || {subject_col}, '')")
        subject_keys = self._lookup.selectExpr("'=' || worker_id AS _subject")
        if self._lookup is self._listed:
            return Groups(df, ["_subject"]).join(df, subject_keys, "left_anti")
        return df.join(subject_keys, "_subject", "left_anti")

    def not_theirs(self, df: DataFrame) -> DataFrame:
        """Filter the output of ``with_owner`` to rows that match none of these subjects."""
        unmatched_df = self._others(df, "_owner")
        unmatched_df = (
            self._others(unmatched_df, "worker_id")
            if "worker_id" in df.columns
            else unmatched_df
        )
        return unmatched_df.select(*map(identifier, df.columns))

    def removed_from(self, table_name: str, df: DataFrame) -> DataFrame:
        """Remove these subjects' rows. In model files, remove their records and preserve all other bytes."""
        owned_df = with_owner(table_name, df)
        if table_name != MODEL_FILES:
            return self.not_theirs(owned_df).drop("_owner")
        record_key = ["path", "row_idx"]
        matched_df = owned_df.select(*record_key).join(
            self.not_theirs(owned_df), record_key, "left_anti"
        )
        deletions = matched_df.groupBy("path").agg(
            *aliased_columns(_gone="collect_list(row_idx)")
        )
        filtered_content = f"IF(_gone IS NULL, content, {MODEL_CSV.without_records('content', '_gone')})"
        files = assign(df.join(deletions, "path", "left"), content=filtered_content)
        return files.select(*map(identifier, df.columns))
