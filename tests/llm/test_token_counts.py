import os
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    add_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows
from trialmill.llm import queries
from trialmill.llm.token_counts import TokenCountCache, Tokenizer

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


def load_reference_counter(filename):
    path = str(Path(os.environ["TOKENIZER_DIR"], filename))
    if filename.endswith(".model"):
        sp_processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(sp_processor.encode(text or ""))
    hf_tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids
    )


def collect_token_counts(cache, docs_df):
    return [
        row["n_tokens"]
        for _, row in sorted(collect_by_id(cache.count(docs_df)).items())
    ]


def test_cache_entries_are_isolated_per_tokenizer(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s>a</s> <|endoftext|>",
        "a  b",
        "a b",
        " a b",
        random_text(1, 20_000),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts), "digest content n_tokens n_bytes place _salt"
    )
    for filename in (PIECES, BYTES):
        result = collect_by_id(
            TokenCountCache(spark, tmp_path, Tokenizer.from_file(filename)).count(
                docs_df
            )
        )
        actual = [
            (row["n_bytes"], row["n_tokens"]) for _, row in sorted(result.items())
        ]
        count_tokens = load_reference_counter(filename)
        assert actual == [
            (len((text or "").encode()), count_tokens(text)) for text in texts
        ]


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    cache = TokenCountCache(spark, tmp_path / "cache [1]", Tokenizer.from_file(PIECES))
    first_batch = [random_text(n % 5, 20) for n in range(300)]
    second_batch = [random_text(n, 20) for n in range(3, 9)]
    for texts, n_entries in (
        (first_batch, 5),
        (second_batch, 9),
        (first_batch + second_batch, 9),
    ):
        assert collect_token_counts(cache, make_documents_df(spark, texts)) == list(
            map(load_reference_counter(PIECES), texts)
        )
        assert cache.entries().count() == n_entries


def test_cache_hit_returns_cached_count_despite_duplicate_entries(spark, tmp_path):
    tokenizer = Tokenizer.from_file(PIECES)
    seed_df = spark.range(2).selectExpr(
        "unhex(sha2('known', 256)) AS digest", "99L AS n_tokens"
    )
    seed_df.write.parquet(f"{tmp_path}/tokenizer={tokenizer.version}")
    cache = TokenCountCache(spark, tmp_path, tokenizer, normalise="lower(trim(text))")
    assert collect_token_counts(
        cache, make_documents_df(spark, ["known", " KNOWN", "a"])
    ) == [99, 99, 1]


def test_small_batch_appends_one_file_without_rescanning_large_cache(spark, tmp_path):
    tokenizer = Tokenizer.from_file(PIECES)
    seed_df = spark.range(0, 50_000, 1, 2).selectExpr(
        "unhex(sha2('t' || id, 256)) AS digest", "id AS n_tokens"
    )
    seed_df.write.parquet(f"{tmp_path}/tokenizer={tokenizer.version}")
    cache = TokenCountCache(spark, tmp_path, tokenizer)
    new_texts = [random_text(n, 9) for n in range(40)]
    counts_df = cache.count(make_documents_df(spark, ["t7", "t49999", *new_texts]))
    expected = [7, 49_999, *map(load_reference_counter(PIECES), new_texts)]
    assert [
        row["n_tokens"] for _, row in sorted(collect_by_id(counts_df).items())
    ] == expected
    assert (cache.entries().count(), len(cache.entries().inputFiles())) == (50_040, 3)
    assert not set(counts_df.inputFiles()) & set(cache.entries().inputFiles())


def test_counts_ignore_tokenizer_truncation_and_padding(tmp_path):
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], BYTES))
    )
    hf_tokenizer.enable_truncation(8)
    hf_tokenizer.enable_padding(length=8)
    hf_tokenizer.save(str(tmp_path / "short.json"))
    modified_tokenizer = Tokenizer.from_file("short.json", tmp_path)
    texts = ["a", random_text(0, 50)]
    assert modified_tokenizer.counter()(texts) == list(
        map(load_reference_counter(BYTES), texts)
    )
    assert modified_tokenizer.version != Tokenizer.from_file(BYTES).version
    with pytest.raises(ValueError, match="expected a file"):
        Tokenizer.from_file("byte_bpe_50k.tiktoken")


def test_handles_duplicate_rows_null_ids_invalid_utf8_and_empty_input(spark, tmp_path):
    cache = TokenCountCache(spark, tmp_path, Tokenizer.from_file(PIECES))
    assert collect_rows(cache.count(make_documents_df(spark, []))) == []
    docs_df = spark.sql(
        "FROM VALUES (1L, 'a'), (1L, 'a'), (NULL, 'a'), (2L, string(X'FF')) t(doc_id, text)"
    )
    invalid_utf8_row = (
        2,
        1,
        load_reference_counter(PIECES)("\N{REPLACEMENT CHARACTER}"),
    )
    assert cache.count(docs_df).orderBy("doc_id").collect() == [
        (None, 1, 1),
        (1, 1, 1),
        (1, 1, 1),
        invalid_utf8_row,
    ]


def test_query_counts_tokens_in_sample_documents(spark, sample_folder):
    result = collect_by_id(queries.token_counts(spark, sample_folder))
    count_tokens = load_reference_counter(PIECES)
    expected_counts = {
        row["doc_id"]: count_tokens(row["text"])
        for row in read_table_rows(sample_folder, "documents")
    }
    actual = {
        doc_id: (row["n_tokens"], row["over_limit"]) for doc_id, row in result.items()
    }
    assert actual == {doc_id: (n, n > 4096) for doc_id, n in expected_counts.items()}
