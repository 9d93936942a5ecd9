"""Predefined queries over a corpus folder, using production settings.

The folder contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels`` (``doc_id``, ``quality``, ``toxic``), ``pages`` (``page_id``, ``url``, ``html``) and
``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, asc_nulls_last, expr, sha2, size

from trialmill.folders import escape_glob
from trialmill.functions.sql import aliased_columns
from trialmill.llm import (
    bpe,
    chats,
    language,
    mixing,
    pii,
    quality,
    site_templates,
    toxicity,
)
from trialmill.llm.exact_dedup import DuplicateIndex
from trialmill.llm.near_dedup import near_duplicates
from trialmill.llm.text import let
from trialmill.llm.token_counts import TokenCountCache, Tokenizer
from trialmill.scale.staging import create_scratch_folder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
# Mean weights are 5, 2 and 1. High-weight sources decay, and low-weight ones ramp up near the end.
SCHEDULES = ((7.5, 5, 2.5), (2, 2), (0.5, 0.5, 2.5))
HELD_OUT = "crc32(binary(string(doc_id))) % 4 = 2"


def table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def get_reference_sql(name: str) -> str:
    """Return a query's reference DuckDB SQL, which expects views named after the tables."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def pii_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII and sensitive-term spans, and a digest of its sanitised text."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = {
        f"n_{entity_type.name}": f"bigint(size(filter(spans, s -> s.kind = '{entity_type.name}')))"
        for entity_type in pii.ENTITY_TYPES
    }
    entities_expr = format_spans("filter(spans, s -> s.kind != 'term')")
    columns = aliased_columns(
        **counts,
        base_sha256=f"sha2({entities_expr}, 256)",
        spans=format_spans("spans"),
        sanitised_sha256="sha2(text, 256)",
    )
    return pii.sanitise(table(spark, folder)).select("doc_id", *columns)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return tokenised(table(spark, folder)).drop("token_ids")


def tokenised(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``token_ids``, token count and digests for verifying the round trip."""
    vocabulary = bpe.Vocabulary.from_file(VOCABULARY_FILE)
    # Build the comma-separated IDs via JSON to avoid allocating a string per ID.
    ids_csv = expr(
        let("substr(json, 2, length(json) - 2)", json="binary(to_json(token_ids))")
    )
    return bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_counts(
    spark: SparkSession, folder: str, cache_folder: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. With ``cache_folder``, only uncached texts are encoded."""
    tokenizer = Tokenizer.from_file(COUNTING_TOKENIZER_FILE)
    cache = TokenCountCache(
        spark, cache_folder or create_scratch_folder(spark), tokenizer
    )
    counts_df = cache.count(table(spark, folder))
    return counts_df.select(
        "*", *aliased_columns(over_limit=f"n_tokens > {CONTEXT_TOKENS}")
    )


def quality_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the filters."""
    return quality.evaluate_quality(table(spark, folder), host="source").select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_rate",
    )


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations that are not a prefix of another as ChatML, with their training spans."""
    spans_expr = (
        "array_join(transform(trained_spans, s -> concat(s.start, ':', s.end)), ',')"
    )
    rendered_df = chats.render_maximal(table(spark, folder, "conversations"))
    return rendered_df.withColumn("trained_spans", expr(spans_expr)).drop("part")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text and count the boilerplate blocks removed."""
    return site_templates.extract_text(table(spark, folder, "pages")).selectExpr(
        *("page_id", "url", "text", "bigint(length(text)) AS n_chars"),
        *("n_blocks", "n_template_blocks", "n_marked_blocks"),
    )


def exact_copies(
    spark: SparkSession, folder: str, index_folder: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group. With ``index_folder``, only new files are read."""
    index = DuplicateIndex(
        spark,
        f"{folder}/documents.parquet",
        index_folder or create_scratch_folder(spark),
    )
    digest = aliased_columns(text_sha256="lower(hex(digest))")
    return index.refresh().select("doc_id", "keep_id", "group_size", "kept", *digest)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using profiles trained without the 25% holdout set."""
    docs_df = table(spark, folder)
    profiles = language.learn_profiles(docs_df.where(f"NOT ({HELD_OUT})"))
    predictions_df = language.identify_language(docs_df, profiles)
    return predictions_df.select(
        "doc_id", *aliased_columns(held_out=HELD_OUT), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the curriculum samples per document, ordered by first position."""
    plan_df = build_curriculum(table(spark, folder)).plan()
    position_columns = aliased_columns(
        first_position="array_min(positions)", last_position="array_max(positions)"
    )
    mix_df = plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", *position_columns
    )
    # Unsampled documents sort last, and ``doc_id`` spreads them across partitions.
    return mix_df.orderBy(asc_nulls_last("first_position"), "doc_id")


def build_curriculum(docs_df: DataFrame) -> mixing.Curriculum:
    """Build a curriculum with a word budget of 1.5x the corpus and at most two epochs per source."""
    return mixing.Curriculum(
        docs_df, mixing.schedule_round_robin(*SCHEDULES), budget=1.5, max_epochs=2
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents transitively, at 75% Jaccard similarity of five-word shingles."""
    return near_duplicates(table(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, and whether it is kept."""
    return toxicity.score(
        table(spark, folder), train_toxicity_chain(spark, folder)
    ).selectExpr(
        "doc_id",
        "probabilities.toxic AS toxic_score",
        "array_contains(flagged, 'toxic') AS toxic",
        "NOT array_contains(flagged, 'toxic') AS kept",
        "probabilities.junk AS junk_score",
    )


def train_toxicity_chain(spark: SparkSession, folder: str) -> toxicity.ClassifierChain:
    """Train a classifier chain on the two labelled categories: junk, then toxic."""
    labels_df = table(spark, folder, "labels").selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )
    return toxicity.train_classifier_chain(
        table(spark, folder), labels_df, ["junk", "toxic"]
    )
