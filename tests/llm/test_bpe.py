import hashlib
import random
from itertools import pairwise

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    add_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows
from trialmill.llm import bpe, queries
from trialmill.llm.word_splits import SPLIT_PATTERN, split_words

EDGE_CASE_CHARS = "  ''strevmldA19.-\n\t\0\x1c\x85 　é中😀²"


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(queries.VOCABULARY_FILE)


def library(vocabulary):
    ranks = dict(vocabulary.ranks)
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS) | st.text(), min_size=1, max_size=4))
def test_character_class_splitting_matches_regex(texts):
    words, offsets = split_words(texts, SPLIT_PATTERN)
    actual = [
        [word.decode() for word in words[start:end].to_pylist()]
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize("common_words", [0, 30, bpe.MAX_COMMON_WORDS])
def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, common_words):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(EDGE_CASE_CHARS, k=80)) for _ in range(40)),
        *("a" * n for n in (1, 2, 3, 7, 127, 128, 129, 255, 256, 257, 5000)),
        random_text(1, 300).replace(" ", ""),
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé中", k=20_000)),
        "x" + "-" * 1001 + " " * 777 + "1234567890" * 99,
        random_text(2, 500),
        "<|endoftext|> we'll say it's 1,234.5",
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts), "token_ids words vocabulary"
    )
    encoded_df = bpe.encode(docs, vocabulary, common_words)
    result = collect_by_id(
        bpe.decode(add_conflicting_columns(encoded_df, "pieces id decoded"), vocabulary)
    )
    encoder = library(vocabulary)
    for doc_id, text in enumerate(texts):
        assert result[doc_id]["token_ids"] == encoder.encode_ordinary(text or "")
        assert result[doc_id]["decoded"] == (text or "").encode()


def test_ties_merge_leftmost_and_vocabulary_words_are_not_split(spark):
    ranks = {bytes([n]): n for n in range(256)} | {b"aa": 256, b"ab": 257, b"xyz": 258}
    small_vocab = bpe.Vocabulary(ranks, pattern=r"\S+|\s")
    docs = make_documents_df(spark, ["aaab xyz xyzx"] * 2, doc_id=[None, None])
    expected_ids = [256, 257, 32, 258, 32, *b"xyzx"]
    assert (
        collect_rows(bpe.encode(docs, small_vocab))
        == [{"doc_id": None, "token_ids": expected_ids}] * 2
    )


@pytest.mark.parametrize("window", [4, 16])
def test_windowed_encoding_matches_whole_word_encoding(spark, monkeypatch, window):
    monkeypatch.setattr(bpe, "WINDOW_BYTES", window)
    rng = random.Random(window)
    alphabet = "cdefghijklmnopqrstuvwxyz"
    # Assign ranks in random order so that one merge can enable a lower-ranked merge.
    tokens = list(
        dict.fromkeys(
            "".join(rng.choices("ab", k=rng.randrange(2, 7))) for _ in range(60)
        )
    )
    # These pairs merge right to left, so a word's first token depends on its last letter.
    tokens += [alphabet[n : n + 2] for n in reversed(range(len(alphabet) - 1))]
    ranks = {bytes([n]): n for n in range(256)} | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    small_vocab = bpe.Vocabulary(ranks)
    texts = ["".join(rng.choices("ab", k=n)) for n in range(1, 150)] + [
        alphabet,
        alphabet[:-1],
    ]
    result = collect_by_id(bpe.encode(make_documents_df(spark, texts), small_vocab))
    encoder = library(small_vocab)
    assert [result[n]["token_ids"] for n in range(len(texts))] == list(
        map(encoder.encode_ordinary, texts)
    )


def test_invalid_token_ids_empty_input_and_incomplete_vocabulary(spark, vocabulary):
    invalid_df = spark.createDataFrame(
        [(None,), ([None, -1, 10**6],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(invalid_df, vocabulary).collect()] == [
        None,
        b"",
    ]
    assert collect_rows(bpe.encode(make_documents_df(spark, []), vocabulary)) == []
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_query_hashes_token_ids_and_decoded_bytes(spark, vocabulary, data_dir):
    result = collect_by_id(queries.token_round_trip(spark, data_dir / "sf0.001"))
    encoder = library(vocabulary)
    for doc in read_table_rows(data_dir / "sf0.001", "documents"):
        expected_ids = encoder.encode_ordinary(doc["text"])
        assert result[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(expected_ids),
            "ids_sha256": hashlib.sha256(
                ",".join(map(str, expected_ids)).encode()
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
