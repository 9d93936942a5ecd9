import zlib
from collections import Counter

import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    add_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows
from trialmill.llm import language, queries


def test_distance_sums_ngram_rank_differences(spark):
    shape = language.ProfileShape(longest=1, per_language=3, per_document=3)
    docs = make_documents_df(
        spark, ["aaaa bbb cc d", "ccc dd a", "zzz", None], lang=["x", "y", None, "z"]
    )
    profiles = language.learn_profiles(docs, shape)
    assert profiles.languages == ["x", "y"]
    # Rank order is b, a, d for the text; a, b, c for x; and c, d, a for y. A missing n-gram costs 3.
    assert profiles.distances("BBB, aa d!").tolist() == pytest.approx(
        [(1 + 1 + 3) / 9, (3 + 1 + 1) / 9]
    )
    assert profiles.nearest("BBB, aa d!") == ("x", pytest.approx(4 / 9))
    assert profiles.nearest("c c d") == ("y", 1)


def reference_profile(texts, size):
    """Rank the most frequent character n-grams (n = 1 to 4) of space-padded words."""
    words = (
        f" {word} "
        for text in texts
        for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())
    )
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]

    def encode_ngram(ngram):
        packed = sum(ord(char) * 0x110001**i for i, char in enumerate(reversed(ngram)))
        return (packed + 2**63) % 2**64

    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda x: (-counts[x], encode_ngram(x)))[:size]
        )
    }


def test_query_matches_reference_without_leaking_held_out_rows(spark, tmp_path):
    alphabets = {"one": "abcdefgh", "two": "cdefghié", "three": "aeiouñçß"}
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(60)]
    true_langs = [list(alphabets)[n % 3] for n in range(60)]
    texts = [
        random_text(n, 5 + 3 * n, alphabets[lang]).title().replace(" ", ", 7 ", 2)
        for n, lang in enumerate(true_langs)
    ]
    labels = [
        "leaked" if is_held_out else lang
        for lang, is_held_out in zip(true_langs, held_out)
    ]
    make_documents_df(spark, texts, lang=labels).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    profiles = {
        lang: reference_profile(
            (text for text, label in zip(texts, labels) if label == lang), 3000
        )
        for lang in alphabets
    }
    for doc_id, row in collect_by_id(queries.languages(spark, tmp_path)).items():
        doc_profile = reference_profile([texts[doc_id]], 400)
        distance, nearest_lang = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else 3000
                    for ngram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        assert tuple(row.values())[1:] == (
            held_out[doc_id],
            nearest_lang,
            pytest.approx(1 - distance / 3000 / len(doc_profile)),
        )


def test_language_ties_are_broken_alphabetically(spark):
    profiles = language.learn_profiles(
        make_documents_df(spark, ["same text"] * 3, lang=["nn", "nb", "no"])
    )
    assert profiles.nearest("same text") == ("nb", 1)


def test_handles_edge_case_rows_and_does_not_truncate_long_texts(spark):
    train_df = make_documents_df(
        spark,
        [random_text(1, 300, "abcd"), random_text(2, 300, "éèêç")],
        lang=["one", "two"],
    )
    profiles = language.learn_profiles(add_conflicting_columns(train_df, "gram n rank"))
    long_text = random_text(3, 3000, "abcd") + " " + random_text(4, 30_000, "éèêç")
    texts = [long_text, long_text, "12 + 3", *EDGE_CASE_TEXTS]
    docs = make_documents_df(spark, texts, doc_id=[None, None, *range(2, len(texts))])
    rows = collect_rows(
        language.identify_language(
            add_conflicting_columns(docs, "lang lang_pred score"), profiles
        )
    )
    assert [row["lang_pred"] for row in rows if row["doc_id"] is None] == ["two", "two"]
    assert {row["doc_id"] for row in rows if row["lang_pred"] == "und"} == {
        2,
        3,
        4,
        5,
        7,
    }
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [], lang=[])
    profiles = language.learn_profiles(empty_df)
    assert profiles.nearest("text") == ("und", 0)
    assert collect_rows(language.identify_language(empty_df, profiles)) == []


def test_held_out_accuracy(spark, sample_folder):
    result = collect_by_id(queries.languages(spark, sample_folder))
    docs = [
        doc
        for doc in read_table_rows(sample_folder, "documents")
        if result[doc["doc_id"]]["held_out"]
    ]
    n_correct = sum(result[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in docs)
    assert 200 < len(docs) < 300 and n_correct >= 0.97 * len(docs)
