"""Pipeline that turns raw documents into token ids for a training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last preserve the input columns. Every stage processes texts of any length
without truncation, treats null text as empty, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialmill.llm import queries
from trialmill.llm.exact_dedup import drop_exact_duplicates
from trialmill.llm.near_dedup import drop_near_duplicates
from trialmill.llm.toxicity import drop_flagged
from trialmill.scale.staging import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on labelled data in ``sf_dir``.

    Each row is scored on its own most toxic passage, so duplicate rows get the same result.
    """
    return drop_flagged(docs, queries.train_toxicity_chain(spark, sf_dir), ["toxic"])


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the first row. Null counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 2 times according to the curriculum, in training order.

    Texts with no words are never sampled, null is its own source, and ``doc_id`` breaks ties.
    """
    return queries.build_curriculum(docs).draws().select("document.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text.

    Null text yields no tokens, duplicate rows are preserved, and other columns are dropped.
    """
    return queries.tokenised(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage reads its input from Parquet.

    If the input is empty, or a stage drops every row, the result is empty but keeps its schema.
    """
    docs = queries.table(spark, sf_dir)
    *preprocessing_stages, (_, final_stage_fn) = STAGES
    for _, stage_fn in preprocessing_stages:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return final_stage_fn(spark, docs, sf_dir)
