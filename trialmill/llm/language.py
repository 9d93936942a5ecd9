"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language or of a document. The out-of-place distance
sums, over the document's profile, how far each n-gram's rank is from its rank in the language
(Cavnar and Trenkle, "N-gram-based text categorization", 1994). Before n-grams are extracted, the
text is lowercased and each run of non-letters is replaced with a single space.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import regex
from pyspark.sql import DataFrame

from trialmill.functions.sql import aliased_columns
from trialmill.llm.batches import map_columns, map_rows
from trialmill.llm.skew import top_n_per_group
from trialmill.scale.staging import stage

UNDETERMINED = "und"
# More languages than ISO 639-3 lists. Together with the profile size, this bounds the broadcast.
MAX_LANGUAGES = 10_000

_LETTER = regex.compile(r"\p{L}")
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M} ][^\p{L}\p{M}]*| [^\p{L}\p{M}]+")
# Odd base for the polynomial hash of an n-gram's code points, modulo 2 ** 64.
_BASE = 0x110001


@dataclass(frozen=True)
class ProfileShape:
    """Maximum n-gram length (``longest``) and number of n-grams kept per language and document."""

    longest: int = 4
    per_language: int = 3000
    per_document: int = 400


@dataclass(frozen=True)
class Profiles:
    """Profile entries for all languages, stored as parallel arrays sorted by n-gram hash."""

    shape: ProfileShape
    languages: list[str]
    grams: np.ndarray
    language_of: np.ndarray
    rank_of: np.ndarray

    def distances(self, text: str) -> np.ndarray:
        """Return the out-of-place distance to each language, normalised to the range 0 to 1."""
        ngrams, counts = _count_ngrams(text, self.shape.longest)
        top_ngrams = ngrams[
            np.argsort(-counts, kind="stable")[: self.shape.per_document]
        ]
        starts, ends = (
            np.searchsorted(self.grams, top_ngrams, side) for side in ("left", "right")
        )
        n_matches = ends - starts
        indices = np.repeat(ends - n_matches.cumsum(), n_matches) + np.arange(
            n_matches.sum()
        )
        rank_diffs = np.abs(
            self.rank_of[indices] - np.repeat(np.arange(len(top_ngrams)), n_matches)
        )
        # An n-gram missing from a language's profile gets the maximum penalty.
        max_penalty = max(self.shape.per_language, self.shape.per_document)
        scores = np.bincount(
            self.language_of[indices], max_penalty - rank_diffs, len(self.languages)
        )
        return 1 - scores / (max_penalty * len(top_ngrams))

    def nearest(self, text: str | None) -> tuple[str, float]:
        if not (self.languages and text and _LETTER.search(text)):
            return UNDETERMINED, 0.0
        distances = self.distances(text)
        return self.languages[distances.argmin()], 1 - distances.min()


def _count_ngrams(text: str, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    normalised = _NOT_LETTERS.sub(" ", f" {text.lower()} ")
    code_points = np.frombuffer(normalised.encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    is_letter = code_points != ord(" ")
    all_ngrams = [code_points[is_letter]]
    ngrams = code_points
    in_one_word = np.ones(len(code_points), bool)
    for n in range(1, max_length):
        ngrams = ngrams[:-1] * _BASE + code_points[n:]
        all_ngrams.append(ngrams[in_one_word[: len(ngrams)]])
        # An n-gram may start or end with a space, but must not span two words.
        in_one_word = in_one_word[: len(ngrams)] & is_letter[n:]
    return np.unique(np.concatenate(all_ngrams), return_counts=True)


def learn_profiles(docs: DataFrame, shape: ProfileShape = ProfileShape()) -> Profiles:
    """Build language profiles from all rows with a non-null ``lang`` and ``text``.

    Duplicate rows are counted. Ties in n-gram frequency are broken deterministically.
    """

    def count_batch_ngrams(languages: list, texts: list) -> list:
        by_language = groupby(sorted(zip(languages, texts)), key=lambda pair: pair[0])
        parts = []
        for language, group in by_language:
            ngrams, counts = _count_ngrams(
                " ".join(text for _, text in group), shape.longest
            )
            parts.append((np.full(len(ngrams), language, object), ngrams, counts))
        return [np.concatenate(column) for column in zip(*parts)]

    labelled = docs.select("lang", "text").dropna()
    counts = map_columns(
        labelled, count_batch_ngrams, "lang string, gram bigint, n bigint", 2 << 20
    )
    counts = counts.groupBy("lang", "gram").agg(*aliased_columns(n="sum(n)"))
    top_ngrams = stage(
        top_n_per_group(counts, ["lang"], "n DESC, gram", "gram", shape.per_language)
    )
    if top_ngrams.where("rank = 0").count() > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it does not hold languages"
        )
    entries = top_ngrams.toArrow().sort_by("gram")
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    ngrams = entries["gram"].to_numpy()
    ranks = entries["rank"].to_numpy()
    return Profiles(shape, languages.tolist(), ngrams, language_indices, ranks)


def identify_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, based only on its full ``text``.

    The score is 1 minus the distance and ranges from 0 to 1. Ties go to the language that sorts
    first. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    ``profiles`` is empty. Duplicate rows are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    return map_rows(
        docs.select("doc_id", "text"),
        lambda doc_id, text: (doc_id, *profiles.nearest(text)),
        "doc_id bigint, lang_pred string, score double",
    )
