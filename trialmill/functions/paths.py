"""Extract metadata from input file paths.

Each function takes and returns a SQL expression.
"""

from __future__ import annotations

from trialmill.functions.sql import literal

CLEANED_SUFFIX = "_cleaned.csv"
EVENTS_SUFFIX = "_events.tsv"


def file_name(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def strip_csv_suffix(path: str) -> str:
    return f"IF(endswith({path}, '.csv'), left({path}, length({path}) - 4), {path})"


def stem(path: str) -> str:
    """Return the file name without ``.csv``, e.g. ``s12_stroop`` for ``raw/a/s12_stroop.csv``."""
    return strip_csv_suffix(file_name(path))


def subject_part(name: str) -> str:
    """Return the text before the first underscore, or the whole name if there is none."""
    return f"substring_index({name}, '_', 1)"


def label_part(name: str) -> str:
    """Return the text after the first underscore, or null if there is no underscore."""
    return f"get(split({name}, '_', 2), 1)"


def log_label(path: str) -> str:
    """Extract the task label from a CSV log's file name; null for any other file."""
    return f"IF(endswith({path}, '.csv'), {label_part(stem(path))}, NULL)"


def output_name(path: str, suffix: str) -> str:
    return f"concat({stem(path)}, {literal(suffix)})"


def scan_subject(path: str) -> str:
    """Extract the subject ID (``s12`` in ``sub-s12/ses-1/...``); null without a ``sub-`` prefix."""
    return f"IF(startswith({path}, 'sub-'), substring(substring_index({path}, '/', 1), 5), NULL)"


def session_folder(path: str) -> str:
    """Extract the session directory (``sub-s12/ses-1/``); empty if the path has fewer levels."""
    return f"regexp_extract({path}, '^[^/]*/[^/]*/', 0)"
