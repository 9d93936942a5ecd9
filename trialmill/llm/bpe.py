"""Byte-level byte-pair encoding (BPE), implemented with Spark's higher-order functions.

Merges are applied in rank order to the bytes of distinct words, with the vocabulary as a literal
map. The most frequent words in the corpus are encoded once and their tokens are broadcast. All other
words are encoded once per document batch that contains them. Only word counts are shuffled, never
texts or tokens, so frequent words and duplicate documents cannot cause skew.

Merging is quadratic in the input length, so words are encoded in *windows*; most words fit in one.
Each subsequent window starts at a token of the previous window and must reproduce that token. Every
pair of adjacent tokens then comes from a single window, and encoding the whole word could only merge
across their boundary if that window had done so too. The result is therefore identical to encoding
the whole word. If two windows disagree, the word is retried with twice the window size.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from trialmill.functions.sql import assign, aliased_columns, named_struct
from trialmill.llm.batches import map_columns
from trialmill.llm.word_splits import SPLIT_PATTERN, split_words
from trialmill.scale.groups import spread
from trialmill.scale.staging import stage

# Limits on the number and length of the words that are broadcast with their tokens.
MAX_COMMON_WORDS = 1 << 20
MAX_COMMON_WORD_BYTES = 32
# Initial window size. It does not affect the resulting tokens.
WINDOW_BYTES = 128

_NUM_BUCKETS = 1 << 15
_NO_RANK = (1 << 31) - 1


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks and a word-split pattern. A rank is both the token id and its merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load one Base64 token and its rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def rank_map(self) -> Column:
        """Return the token-to-rank lookup as a literal. Keys use one character per byte.

        Map lookups in Spark are linear scans, so the entries are bucketed into small maps by CRC32.
        """
        buckets: list[list[tuple[str, int]]] = [[] for _ in range(_NUM_BUCKETS)]
        for token, rank in self.ranks.items():
            key = token.decode("latin-1")
            buckets[zlib.crc32(key.encode()) % _NUM_BUCKETS].append((key, rank))
        return _large_literal(
            pa.array(buckets, pa.map_(pa.string(), pa.int32())), "map<string,int>"
        )

    def pieces(self) -> Column:
        """Return a literal array of token bytes indexed by id, cast to strings for ``array_join``."""
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        tokens = [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
        return _large_literal(pa.array(tokens, pa.binary()), "string")


def _large_literal(values: pa.Array, element_type: str) -> Column:
    """Wrap an array in a scalar subquery, which Spark turns into a literal only at execution time.

    A regular literal is printed in full in every plan description and is serialized to each task as
    an object graph. This one remains a single block of bytes.
    """
    array_df = SparkSession.active().createDataFrame(
        pa.table({"value": _to_single_row(values)})
    )
    return array_df.select(array_df["value"].cast(f"array<{element_type}>")).scalar()


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row. Special tokens are not recognized.

    Null text yields no tokens. Duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows. ``max_common_words`` trades memory for speed without affecting the result.
    """
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        _tokenize_common_words(docs, vocabulary, max_common_words)
    )
    pattern = vocabulary.pattern

    def pack_batch(doc_ids: list, texts: list) -> tuple:
        """Pack a batch into one row of cached tokens, uncached words and per-document indices into both."""
        common_words = common_broadcast.value
        words, offsets = _dictionary_encode_words(texts, pattern)
        distinct_words = words.dictionary
        matches = pc.index_in(common_words["word"], distinct_words)
        cached_tokens = (
            common_words["tokens"].filter(matches.is_valid()).combine_chunks()
        )
        cached_idx = matches.drop_null().to_numpy()
        uncached_idx = np.delete(np.arange(len(distinct_words)), cached_idx)
        indices = np.argsort(np.concatenate([cached_idx, uncached_idx])).astype(
            np.int32
        )[words.indices]
        return [doc_ids], *map(
            _to_single_row,
            (
                *_merge_token_runs(indices, offsets, cached_tokens),
                distinct_words.take(uncached_idx),
            ),
        )

    batches = map_columns(
        docs.select("doc_id", "text"),
        pack_batch,
        "doc_ids array<bigint>, places array<array<int>>, ready array<array<int>>, "
        "words array<binary>",
    )
    documents_expr = _bind(
        """zip_with(doc_ids, places, (id, own) -> named_struct(
            'doc_id', id, 'runs', transform(own, place -> tokens[place])))""",
        rank_map="vocabulary",
        tokens=f"concat(ready, transform(words, word -> {_encode_word(WINDOW_BYTES)}))",
    )
    return (
        batches.withColumn("vocabulary", vocabulary.rank_map()).selectExpr(
            f"inline({documents_expr})"
        )
        # Flatten outside the lambda so that Spark uses codegen and avoids boxing the ids.
        .selectExpr("doc_id", "flatten(runs) AS token_ids")
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may contain invalid UTF-8.

    A null array decodes to null. Null and out-of-vocabulary ids are skipped. An existing
    ``decoded`` column is replaced, and all other columns are preserved.
    """
    decoded_expr = _bind(
        "array_join(transform(token_ids, id -> get(pieces, id)), '')", pieces="decoded"
    )
    return assign(
        rows.withColumn("decoded", vocabulary.pieces()),
        decoded=f"binary({decoded_expr})",
    )


def _tokenize_common_words(
    docs: DataFrame, vocabulary: Vocabulary, limit: int
) -> pa.Table:
    """Return ``word`` and ``tokens`` for up to ``limit`` of the most frequent short words."""
    pattern = vocabulary.pattern

    def count_words(texts: list) -> tuple:
        words, _ = _dictionary_encode_words(texts, pattern)
        return words.dictionary, np.bincount(words.indices.to_numpy())

    repeated_words = stage(
        map_columns(docs.select("text"), count_words, "word binary, n bigint")
        .where(f"length(word) <= {MAX_COMMON_WORD_BYTES}")
        .groupBy("word")
        .agg(*aliased_columns(tier="int(4 * log2(sum(n)))"))
        .where("tier > 0")
    )
    tier_sizes = dict(repeated_words.groupBy("tier").count().collect())
    excluded_tiers = [
        tier
        for tier in tier_sizes
        if sum(tier_sizes[t] for t in tier_sizes if t >= tier) > limit
    ]
    return (
        spread(repeated_words.where(f"tier > {max(excluded_tiers, default=0)}"), "word")
        .withColumn("vocabulary", vocabulary.rank_map())
        .select(
            "word",
            *aliased_columns(
                tokens=_bind(_encode_word(WINDOW_BYTES), rank_map="vocabulary")
            ),
        )
        .toArrow()
    )


def _dictionary_encode_words(
    texts: list, pattern: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    words, offsets = split_words([text or "" for text in texts], pattern)
    return words.dictionary_encode(), offsets


def _merge_token_runs(
    places: np.ndarray, offsets: np.ndarray, cached_tokens: pa.ListArray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Concatenate the cached tokens of adjacent words in each text, so Spark handles fewer arrays.

    Returns each text's remapped indices and the token runs. Uncached words are indexed after the runs.
    """
    is_cached = places < len(cached_tokens)
    is_segment_start = ~(is_cached & np.roll(is_cached, 1))
    is_segment_start[offsets[offsets < len(places)]] = True
    tokens = cached_tokens.take(places[is_cached])
    run_offsets = tokens.offsets.filter(np.append(is_segment_start[is_cached], True))
    runs = pa.ListArray.from_arrays(run_offsets, tokens.values)

    segment_starts = np.flatnonzero(is_segment_start)
    is_run = is_cached[segment_starts]
    remapped = np.where(
        is_run,
        np.cumsum(is_run) - 1,
        places[segment_starts] - len(cached_tokens) + len(runs),
    )
    return (
        pa.ListArray.from_arrays(
            np.searchsorted(segment_starts, offsets), remapped.astype(np.int32)
        ),
        runs,
    )


def _to_single_row(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _bind(body: str, /, **values: str) -> str:
    """Bind SQL variables for use in ``body`` and later values. Unlike ``text.let``, this makes no copies."""
    for name, value in reversed(values.items()):
        body = f"aggregate(array(), {value}, (held, unused) -> held, {name} -> {body})"
    return body


def _rank(piece: str) -> str:
    return _bind(
        f"rank_map[int(crc32(binary(piece)) & {_NUM_BUCKETS - 1})][piece]", piece=piece
    )


def _pack_part(start: str, pair_bytes: str) -> str:
    """Pack a word part into a bigint: its merge rank with the next part (high bits) and its start.

    The minimum of a word's parts is thus the next to merge. An empty sentinel part ends the word.
    """
    return f"shiftleft(bigint(coalesce({_rank(pair_bytes)}, {_NO_RANK})), 32) | {start}"


def _part_start(part: str) -> str:
    return f"int({part} & {(1 << 32) - 1})"


def _slice_bytes(first: str, last: str) -> str:
    return f"substr(bytes, {first}, {last} - {first})"


def _merge_best_pair() -> str:
    """Merge the lowest-ranked pair in ``parts``. Only the merged part and its predecessor are re-ranked."""
    reranked_part = _bind(
        _pack_part("first", _slice_bytes("first", _part_start("get(merged, n + 2)"))),
        first=_part_start("part"),
    )
    updated_parts = _bind(
        f"transform(merged, (part, n) -> if(n < taken AND n >= taken - 2, {reranked_part}, part))",
        taken="int(array_position(parts, best))",
        merged="array_remove(parts, parts[taken])",
    )
    return _bind(
        f"if(best < {_NO_RANK << 32}, {updated_parts}, parts)", best="array_min(parts)"
    )


_TOKEN_IDS = f"transform(sequence(1, size(cuts) - 1), n -> {_rank(_slice_bytes('cuts[n - 1]', 'cuts[n]'))})"


def _apply_merges(finish: str) -> str:
    """Merge ``bytes`` in rank order, leftmost on ties, then apply ``finish`` to the boundaries (``cuts``)."""
    initial_part = _pack_part("n", "if(n < length(bytes), substr(bytes, n, 2), NULL)")
    return f"""aggregate(
        sequence(2, length(bytes)),
        transform(sequence(1, length(bytes) + 1), n -> {initial_part}),
        (parts, turn) -> {_merge_best_pair()},
        parts -> {_bind(finish, cuts=f"transform(parts, part -> {_part_start('part')})")})"""


def _encode_windowed() -> str:
    """Build SQL that encodes ``word`` in ``width``-byte windows, yielding null if they are too small.

    The accumulator holds the finalized ``ids``, the ``start`` of the next window and its ``expected``
    first token. Windows are processed in chunks to avoid copying all earlier ids for each window.
    """
    empty_ids = "CAST(array() AS array<int>)"
    overlap_matches = "coalesce(done.expected = folded.ids[0], true)"
    next_window = _bind(
        named_struct(
            ids="concat(done.ids, slice(folded.ids, 1, n_settled))",
            start=f"if({overlap_matches}, done.start + folded.cuts[n_settled] - 1, NULL)",
            expected="get(folded.ids, n_settled)",
        ),
        bytes="decode(substr(word, done.start, width), 'ISO-8859-1')",
        folded=_apply_merges(named_struct(ids=_TOKEN_IDS, cuts="cuts")),
        # Tokens in the last quarter of a window are not final, as later bytes may change them.
        n_settled="""if(done.start > length(word) - width, size(folded.ids),
                        size(filter(folded.cuts, cut -> cut <= 0.75D * width)) - 1)""",
    )
    next_chunk = _bind(
        named_struct(
            ids="concat(swept.ids, stretch.ids)",
            start="stretch.start",
            expected="stretch.expected",
        ),
        stretch=f"""aggregate(
            turns, {named_struct(ids=empty_ids, start="swept.start", expected="swept.expected")},
            (done, turn) -> if(done.start <= length(word), {next_window}, done))""",
    )
    return _bind(
        f"""aggregate(
            turns, {named_struct(ids=empty_ids, start="1", expected="int(NULL)")},
            (swept, turn) -> if(swept.start <= length(word), {next_chunk}, swept),
            swept -> if(swept.start > length(word), swept.ids, NULL))""",
        turns="sequence(0, int(sqrt(4 * (length(word) / width))))",
    )


def _encode_word(window_bytes: int) -> str:
    """Build SQL that encodes ``word``. A word in the vocabulary is one token, even if no merges produce it."""
    windowed_with_retry = f"""aggregate(
        sequence(0, int(log2(length(word) / {window_bytes})) + 1), CAST(NULL AS array<int>),
        (found, doublings) -> coalesce(found, {_bind(_encode_windowed(), width=f"shiftleft({window_bytes}, doublings)")}))"""
    return _bind(
        f"""CASE WHEN whole IS NOT NULL THEN array(whole)
                 WHEN length(word) <= {window_bytes} THEN {_apply_merges(_TOKEN_IDS)}
                 ELSE {windowed_with_retry} END""",
        bytes="decode(word, 'ISO-8859-1')",
        whole=_rank("bytes"),
    )
