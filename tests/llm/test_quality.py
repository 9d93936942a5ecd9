import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_rows, read_table_rows
from trialmill.llm import quality, queries
from trialmill.llm.text import extract_host


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_metrics_match_reference(spark):
    rng = random.Random(3)
    parts = ["a ", "b ", "#é ", "a\n", "\n", " \r\n"]
    five_gram = random_text(0, 5)
    boundary_texts = [f"{five_gram} {random_text(1, n)} {five_gram}" for n in (39, 40)]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        random_text(2, 9),
        random_text(2, 10),
        "a a a a a",
        "a a a a a a",
    ]
    docs_df = make_documents_df(spark, texts, source=["s"] * len(texts))
    result = collect_by_id(
        quality.evaluate_quality(
            add_conflicting_columns(docs_df, "words lines host kept n_words")
        )
    )
    for doc_id, text in enumerate(texts):
        assert reference_metrics(text).items() <= result[doc_id].items()


def test_drops_valid_documents_from_low_quality_host_unless_host_is_small(spark):
    host_stats = {f"fine{n}": (n % 8, 30) for n in range(24)} | {
        "farm": (54, 60),
        "tiny": (2, 3),
    }
    hosts = [host for host, (_, n_docs) in host_stats.items() for _ in range(n_docs)]
    texts = [
        "" if n < n_failed else random_text(n, 20)
        for n_failed, n_docs in host_stats.values()
        for n in range(n_docs)
    ]
    urls = [f"https://user@WWW.{host}.example:80/page?x=1" for host in hosts]
    result_df = quality.evaluate_quality(
        make_documents_df(spark, texts, url=urls), host=extract_host("url")
    )
    valid_by_host = {
        row["host"]: row for row in collect_rows(result_df) if not row["base_failed"]
    }
    assert [host for host, row in valid_by_host.items() if not row["kept"]] == [
        "farm.example"
    ]
    assert 0.5 < valid_by_host["farm.example"]["host_rate"] < 0.9
    assert 140 / 783 < valid_by_host["tiny.example"]["host_rate"] < 0.5


def test_fit_prior_recovers_simulation_parameters(spark):
    rng = random.Random(4)
    sizes = [rng.randint(1, 80) for _ in range(3000)]
    host_stats = [(n, rng.binomialvariate(n, rng.betavariate(2, 7))) for n in sizes]
    prior = quality.fit_prior(
        spark.createDataFrame(host_stats, "n_docs long, n_failed long")
    )
    assert (prior.mean, prior.correlation) == pytest.approx((2 / 9, 1 / 10), abs=0.01)


def test_handles_null_hosts_duplicate_rows_and_empty_input(spark):
    docs_df = make_documents_df(
        spark,
        [random_text(1, 20)] * 2 + [None] * 5,
        doc_id=[1, 1, 2, 3, 4, 5, None],
        source=[None] * 7,
    )
    assert [
        row["doc_id"]
        for row in collect_rows(quality.evaluate_quality(docs_df))
        if row["kept"]
    ] == [1, 1]
    assert (
        collect_rows(quality.evaluate_quality(make_documents_df(spark, [], source=[])))
        == []
    )


def test_query_keeps_valid_documents_from_typical_sources(spark, sample_folder):
    result = collect_by_id(queries.quality_results(spark, sample_folder))
    for doc in read_table_rows(sample_folder, "documents"):
        expected = reference_metrics(doc["text"])
        assert {**expected, "kept": not expected["base_failed"]}.items() <= result[
            doc["doc_id"]
        ].items()
