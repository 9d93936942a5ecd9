"""Check that each task holds only a few megabytes of text off-heap, regardless of row length."""

import pytest

from tests.support import settings
from trialmill.llm import batches, bpe, toxicity

ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
N_TEXTS, TEXT_BYTES = 1000, 10_000


@pytest.fixture
def docs(spark):
    """Reset the Arrow batch size limit to Spark's default and return 10 MB in one partition."""
    spark.conf.unset(ARROW_MAX_BYTES_CONF)
    ids_df = spark.range(N_TEXTS, numPartitions=1)
    return ids_df.selectExpr(
        "id AS doc_id", f"repeat(' word', {TEXT_BYTES // 5}) AS text"
    )


@pytest.fixture
def only_small_batches(monkeypatch):
    """Fail any task that receives an Arrow batch larger than 4 MiB."""

    def reject_oversized_batches(batch_iter, max_bytes):
        for batch in batch_iter:
            if batch.nbytes > 4 << 20:
                raise MemoryError(f"got {batch.nbytes} bytes at once")
            yield batch

    monkeypatch.setattr(batches, "bounded", reject_oversized_batches)


def test_encoder_receives_small_batches(docs, only_small_batches):
    encoded_df = bpe.encode(docs, bpe.Vocabulary({bytes([n]): n for n in range(256)}))
    assert (
        encoded_df.selectExpr("sum(size(token_ids))").first()[0] == N_TEXTS * TEXT_BYTES
    )


def test_toxicity_filter_receives_small_batches(docs, only_small_batches):
    assert (
        toxicity.drop_flagged(docs, toxicity.ClassifierChain([], []), []).count()
        == N_TEXTS
    )


def test_text_exceeding_batch_limit_is_not_truncated(docs):
    long_texts_df = docs.where("doc_id < 2").selectExpr("repeat(text, 500) AS text")
    lengths_df = batches.map_rows(long_texts_df, lambda text: (len(text),), "n bigint")
    assert lengths_df.collect() == [(500 * TEXT_BYTES,)] * 2


def test_configured_batch_limit_is_not_overridden(spark, docs):
    with settings(spark, {ARROW_MAX_BYTES_CONF: str(32 << 20)}):
        batches.map_rows(docs.select("text"), lambda text: (len(text),), "n bigint")
        assert spark.conf.get(ARROW_MAX_BYTES_CONF) == str(32 << 20)
