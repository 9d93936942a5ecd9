"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    " ",
    "😀 á İ ß 中文",
    "a\0b",
    "x " * 30_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Build a documents DataFrame with any extra string columns. ``doc_id`` defaults to 0..n-1."""
    texts = list(texts)
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(pa.table({"doc_id": ids, **string_columns})).coalesce(
        3
    )


def add_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("clash") for name in names.split()})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
