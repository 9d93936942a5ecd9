"""Toxicity scoring with a chain of linear classifiers.

The chain has one logistic model per category. Each takes the text's terms and the probabilities of
the preceding categories as features (Read et al., "Classifier chains for multi-label classification",
2011). Training uses out-of-fold probabilities, from models trained on neither the example nor its
duplicates, so that later models learn how reliable those probabilities are on unseen text.

Terms are lower-cased words and their four- and six-character prefixes. Spark selects the terms
associated with each category and scores the corpus. The weights are fitted on a bounded sample.

Each text is covered by sliding windows with 50% overlap and takes the maximum window score, so benign
text cannot dilute toxic content. In training, an example keeps only the windows that score highest on
the selected terms, which bounds its size in the sample regardless of text length.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from trialmill.functions.sql import (
    assign,
    identifier,
    literal,
    aliased_columns,
    named_struct,
)
from trialmill.llm.batches import map_columns, batch_predicate, limit_arrow_batch_size
from trialmill.llm.skew import top_n_per_group
from trialmill.llm.word_splits import SPLIT_PATTERN, split_words
from trialmill.scale.groups import spread
from trialmill.scale.staging import stage

STEM_LENGTHS = (4, 6)
# Window size in words and punctuation marks. A feature is the square root of a term's count in a window.
WINDOW_WORDS = 256

_MAX_SWEEPS = 100
# Feature extraction uses up to 60 times the memory of the batch's texts.
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each model uses at most ``max_examples`` labelled rows and ``max_terms`` terms.

    These limits bound the data fitted on the driver. A term needs a G statistic of at least
    ``min_evidence``, by default the 0.1% significance level. ``l1`` and ``l2`` are regularisation strengths.
    """

    max_examples: int = 30_000
    max_terms: int = 1000
    min_evidence: float = 10.83
    folds: int = 4
    l1: float = 0.5
    l2: float = 0.05


class _Features(NamedTuple):
    """A sparse window-by-term matrix in COO format. ``owns`` maps each window to its text's index."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    owns: np.ndarray

    def worst(self, term_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and score of each text's highest-scoring window."""
        scores = np.bincount(
            self.rows, self.values * term_weights[self.columns], len(self.owns)
        )
        top_windows = np.lexsort((scores, self.owns))[
            np.cumsum(np.bincount(self.owns)) - 1
        ]
        return top_windows, scores[top_windows]

    def only(self, windows: np.ndarray) -> _Features:
        """Return the submatrix for the given window indices, which must be sorted."""
        mask = np.isin(self.rows, windows)
        rows = np.searchsorted(windows, self.rows[mask])
        return _Features(
            rows, self.columns[mask], self.values[mask], self.owns[windows]
        )


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression weights. ``chain_weights`` has the intercept, then one per preceding category."""

    term_weights: np.ndarray
    chain_weights: np.ndarray

    def predict(self, features: _Features, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(
            earlier @ self.chain_weights + features.worst(self.term_weights)[1]
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """A category's model, decision threshold, and out-of-fold F1 score at that threshold."""

    category: str
    model: LogisticModel
    threshold: float
    held_out_f1: float


@dataclass(frozen=True)
class ClassifierChain:
    terms: list[str]
    links: list[CategoryClassifier]

    def probabilities(self, texts: list) -> np.ndarray:
        """Return a text-by-category probability matrix. Each model takes the preceding columns as input."""
        features, _ = _extract_features(texts, pa.array(self.terms, pa.string()))
        chain_inputs = np.ones((len(texts), 1))
        for classifier in self.links:
            chain_inputs = np.column_stack(
                [chain_inputs, classifier.model.predict(features, chain_inputs)]
            )
        return chain_inputs[:, 1:]


def score(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return ``doc_id``, per-category ``probabilities`` and ``flagged`` categories for every row.

    Null text is treated as empty, and a long text takes its maximum window score. Duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    scored = map_columns(
        docs.select("doc_id", "text"),
        lambda doc_ids, texts: (doc_ids, list(chain.probabilities(texts))),
        "doc_id bigint, p array<double>",
        _BATCH_BYTES,
    )
    names = [literal(clf.category) for clf in chain.links]
    flag_exprs = (
        f"if(p[{i}] > {clf.threshold}, {names[i]}, NULL)"
        for i, clf in enumerate(chain.links)
    )
    return scored.selectExpr(
        "doc_id",
        f"map_from_arrays(array({', '.join(names)}), p) AS probabilities",
        f"array_compact(array({', '.join(flag_exprs)})) AS flagged",
    )


def drop_flagged(
    docs: DataFrame, chain: ClassifierChain, categories: Sequence[str]
) -> DataFrame:
    """Filter out rows flagged for any of ``categories``, preserving all columns.

    Each row is scored on its own text, regardless of its id, and no shuffle is needed.
    """
    limit_arrow_batch_size(docs.sparkSession)
    thresholds = [
        clf.threshold if clf.category in categories else np.inf for clf in chain.links
    ]
    is_clean = batch_predicate(
        "text",
        lambda texts: (chain.probabilities(texts) <= thresholds).all(1),
        _BATCH_BYTES,
    )
    return docs.where(is_clean)


def train_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit a classifier chain. ``labels`` has ``doc_id`` and a 0/1 column for each of ``categories``.

    A null label excludes the row from that category only. Duplicate texts are merged into one example,
    which is positive if any duplicate is. A category with no positive examples flags nothing. Emits a
    ``RuntimeWarning`` if a model does not converge.
    """
    examples = stage(_sample_examples(docs, labels, categories, training))
    term_stats = _select_terms(examples, len(categories), training).collect()
    terms = sorted({row.term for row in term_stats})
    term_index = {term: i for i, term in enumerate(terms)}
    log_lifts = np.zeros((len(categories), training.folds + 1, len(terms)))
    for row in term_stats:
        log_lifts[row.category, row.held_out, term_index[row.term]] = np.log(
            row.hits / (row.n * row.rate)
        )
    features, folds, targets = _fetch(examples, terms, log_lifts)

    classifiers = []
    chain_inputs = np.ones((len(folds), 1))
    for category_idx, category in enumerate(categories):
        target = targets[:, category_idx]
        labelled = target >= 0
        oof_probs = np.zeros(len(folds))
        # The last fold is empty, so the final model is trained on all labelled examples.
        for fold in range(training.folds + 1):
            train_mask = labelled & (folds != fold)
            model = _fit_to_windows(
                features,
                log_lifts[category_idx, fold],
                chain_inputs,
                target,
                train_mask,
                training,
            )
            oof_probs[folds == fold] = model.predict(features, chain_inputs)[
                folds == fold
            ]
        classifiers.append(
            CategoryClassifier(
                category,
                model,
                *_select_threshold(oof_probs[labelled], target[labelled]),
            )
        )
        chain_inputs = np.column_stack([chain_inputs, oof_probs])
    return ClassifierChain(terms, classifiers)


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: TrainingConfig,
) -> DataFrame:
    """Sample the rows with the lowest id hashes, returning ``text``, ``fold`` and ``labels`` (-1 if unknown)."""
    label_exprs = [
        f"int({identifier(name)} > 0) AS label_{i}" for i, name in enumerate(categories)
    ]
    sample = (
        labels.dropna(how="all", subset=list(map(identifier, categories)))
        .selectExpr("doc_id", *label_exprs)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(training.max_examples)
    )
    label_aggs = ", ".join(
        f"coalesce(max(label_{i}), -1)" for i in range(len(categories))
    )
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text").join(
        broadcast(sample), "doc_id"
    )
    examples = spread(
        texts.groupBy("text").agg(*aliased_columns(labels=f"array({label_aggs})")),
        "text",
    )
    return assign(examples, fold=f"int(pmod(xxhash64(text), {training.folds}))")


def _extract_features(
    texts: list, terms: pa.Array | None = None
) -> tuple[_Features, pa.Array]:
    """Return the window-by-term matrix and its vocabulary. ``terms`` defaults to all terms in ``texts``."""
    words, offsets = split_words(
        [(text or "").lower() for text in texts], SPLIT_PATTERN
    )
    words = words.dictionary_encode()
    full_words = pc.utf8_trim_whitespace(words.dictionary.cast(pa.string()))
    word_forms = [full_words]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(full_words, 0, length), "*", ""
        )
        word_forms.append(
            pc.if_else(pc.greater(pc.utf8_length(full_words), length), stems, None)
        )
    candidate_terms = pa.concat_arrays(word_forms)
    if terms is None:
        terms = candidate_terms.drop_null().unique()
    columns = (
        pc.index_in(candidate_terms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(word_forms), -1)
    )
    columns = columns[:, words.indices]
    word_counts = np.diff(offsets)
    stride = WINDOW_WORDS // 2
    n_windows = np.maximum((word_counts - 1) // stride, 1)
    _, positions = matches = np.nonzero(columns >= 0)
    text_ids = np.searchsorted(offsets, positions, "right") - 1
    # Each word belongs to the window starting at its stride boundary and to the previous window.
    windows = (positions - offsets[text_ids]) // stride - np.array([[0], [1]])
    cells = ((np.cumsum(n_windows) - n_windows)[text_ids] + windows << 32) + columns[
        matches
    ]
    cells, counts = np.unique(
        cells[(windows >= 0) & (windows < n_windows[text_ids])], return_counts=True
    )
    window_to_text = np.repeat(np.arange(len(texts)), n_windows)
    return _Features(*np.divmod(cells, 1 << 32), np.sqrt(counts), window_to_text), terms


def _select_terms(
    examples: DataFrame, n_categories: int, training: TrainingConfig
) -> DataFrame:
    """Select positively associated terms per ``category`` and ``held_out`` fold, by G-test on the other folds."""

    def count_doc_frequencies(texts: list, labels: list, folds: list) -> tuple:
        features, terms = _extract_features(texts)
        groups, group_ids = np.unique(
            np.column_stack([labels, folds]), axis=0, return_inverse=True
        )
        term_text_pairs = np.unique(
            features.columns * len(texts) + features.owns[features.rows]
        )
        columns, rows = np.divmod(term_text_pairs, len(texts))
        cells = columns * len(groups) + group_ids.ravel()[rows]
        cells, counts = np.unique(cells, return_counts=True)
        columns, group_idx = np.divmod(cells, len(groups))
        return (
            terms.take(columns),
            pa.array(groups[:, :-1].tolist()).take(group_idx),
            groups[group_idx, -1],
            counts,
        )

    def count_expr(category: int, fold: int, min_label: int) -> str:
        return f"sum(if(fold != {fold} AND labels[{category}] >= {min_label}, n, 0))"

    category_folds = [
        (c, fold) for c in range(n_categories) for fold in range(training.folds + 1)
    ]
    rate_exprs = (
        f"try_divide({count_expr(*pair, 1)}, {count_expr(*pair, 0)})"
        for pair in category_folds
    )
    base_rates = assign(examples, n="1").selectExpr(*rate_exprs).first()
    stats_exprs = (
        named_struct(
            category=str(c),
            held_out=str(fold),
            rate=literal(rate),
            hits=count_expr(c, fold, 1),
            n=count_expr(c, fold, 0),
        )
        for (c, fold), rate in zip(category_folds, base_rates)
    )
    doc_frequencies = map_columns(
        examples.select("text", "labels", "fold"),
        count_doc_frequencies,
        "term string, labels array<bigint>, fold bigint, n bigint",
        _BATCH_BYTES,
    )
    associated_terms = (
        doc_frequencies.groupBy("term")
        .agg(*aliased_columns(fits=f"array({', '.join(stats_exprs)})"))
        .selectExpr("term", "inline(fits)")
        .where("hits > n * rate")
    )
    negatives_expr = "if(hits = n, 0, (n - hits) * log((n - hits) / (n * (1 - rate))))"
    scored_terms = assign(
        associated_terms,
        evidence=f"2 * (hits * log(hits / (n * rate)) + {negatives_expr})",
    )
    return top_n_per_group(
        scored_terms.where(f"evidence >= {training.min_evidence}"),
        ["category", "held_out"],
        "evidence DESC, term",
        "term",
        training.max_terms,
    )


def _fetch(
    examples: DataFrame, terms: list[str], log_lifts: np.ndarray
) -> tuple[_Features, np.ndarray, np.ndarray]:
    """Collect the sample's features (sorted by term), folds and labels to the driver.

    ``log_lifts`` holds a term weight vector per category and fold. Only each text's highest-scoring
    window under each vector is kept.
    """

    def extract_top_windows(
        keys: list, folds: list, labels: list, texts: list
    ) -> tuple:
        features, _ = _extract_features(texts, pa.array(terms, pa.string()))
        top_windows = [
            features.worst(weights)[0]
            for category_weights in log_lifts
            for weights in category_weights
        ]
        rows, columns, values, window_to_text = features.only(np.unique(top_windows))
        starts = np.searchsorted(window_to_text, np.arange(len(texts) + 1))
        coo_arrays = (
            np.int32(rows - starts[window_to_text[rows]]),
            np.int32(columns),
            np.float32(values),
        )
        list_arrays = (
            pa.ListArray.from_arrays(np.searchsorted(rows, starts), array)
            for array in coo_arrays
        )
        return keys, folds, labels, np.diff(starts), *list_arrays

    schema = """key bigint, fold int, labels array<int>, n_windows int,
        windows array<int>, columns array<int>, values array<float>"""
    keyed_examples = examples.select(xxhash64("text"), "fold", "labels", "text")
    table = (
        map_columns(keyed_examples, extract_top_windows, schema, _BATCH_BYTES)
        .toArrow()
        .sort_by("key")
    )
    windows, columns, values, labels = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("windows", "columns", "values", "labels")
    )
    term_order = np.argsort(columns, kind="stable")
    n_windows = table["n_windows"].to_numpy()
    starts = np.cumsum(n_windows) - n_windows
    rows = starts[pc.list_parent_indices(table["columns"]).to_numpy()] + windows
    window_to_text = np.repeat(np.arange(len(n_windows)), n_windows)
    features = _Features(
        rows[term_order], columns[term_order], values[term_order], window_to_text
    )
    return features, table["fold"].to_numpy(), labels.reshape(-1, len(log_lifts))


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)


def _fit_to_windows(
    features: _Features,
    guide: np.ndarray,
    earlier: np.ndarray,
    target: np.ndarray,
    seen: np.ndarray,
    training: TrainingConfig,
) -> LogisticModel:
    """Fit a model on the texts in the training mask ``seen``, using terms with a non-zero ``guide`` weight.

    A positive text contributes only its highest-scoring window.
    """
    text_ids = features.owns
    mask = target[text_ids] == 0
    mask[features.worst(guide)[0]] = True
    mask &= seen[text_ids]
    term_ids = np.flatnonzero(guide).tolist()
    return _fit_logistic_regression(
        features,
        term_ids,
        len(guide),
        earlier[text_ids],
        target[text_ids],
        mask,
        training,
    )


def _fit_logistic_regression(
    features: _Features,
    term_ids: list[int],
    n_terms: int,
    earlier: np.ndarray,
    target: np.ndarray,
    seen: np.ndarray,
    training: TrainingConfig,
) -> LogisticModel:
    """Fit a regularised logistic regression on the ``seen`` windows by coordinate descent with Newton steps.

    Term weights are constrained to be non-negative, so that benign words cannot offset toxic ones.
    """
    columns = [(np.flatnonzero(seen), column[seen]) for column in earlier.T]
    n_unconstrained = len(columns)
    bounds = (
        np.searchsorted(features.columns, term_ids, side) for side in ("left", "right")
    )
    for start, end in zip(*bounds):
        rows, values = features.rows[start:end], features.values[start:end]
        columns.append((rows[seen[rows]], values[seen[rows]]))
    weights = np.zeros(len(columns))
    logits = np.zeros(len(target))

    def update_weight(i: int) -> float:
        rows, values = columns[i]
        p = _sigmoid(logits[rows])
        gradient = values @ (p - target[rows]) + training.l2 * weights[i]
        hessian = values**2 @ (p * (1 - p)) + training.l2
        if i < n_unconstrained:
            delta = -gradient / hessian
        else:
            delta = max(-(gradient + training.l1) / hessian, -weights[i])
        delta = min(max(delta, -1.0), 1.0)
        weights[i] += delta
        logits[rows] += delta * values
        return abs(delta)

    for _ in range(_MAX_SWEEPS):
        if max(map(update_weight, range(len(columns)))) < 1e-2:
            break
        # Most weights stay at zero, so make extra passes over the active set before the next full sweep.
        for i in np.tile(np.flatnonzero(weights), 4):
            update_weight(i)
    else:
        warnings.warn(
            f"a model of the chain did not converge in {_MAX_SWEEPS} sweeps",
            RuntimeWarning,
        )
    term_weights = np.zeros(n_terms)
    term_weights[term_ids] = weights[n_unconstrained:]
    return LogisticModel(term_weights, weights[:n_unconstrained])


def _select_threshold(
    probabilities: np.ndarray, target: np.ndarray
) -> tuple[float, float]:
    """Return the threshold closest to 0.5 among those within one standard error of the best F1, and its F1.

    A threshold that is low by chance would add false positives with every window of a long text.
    """

    def f1(threshold: float) -> float:
        flagged = probabilities > threshold
        return float(2 * target[flagged].sum() / max(flagged.sum() + target.sum(), 1))

    f1_scores = {i / 20: f1(i / 20) for i in range(4, 19)}
    best_f1 = max(f1_scores.values())
    std_error = np.sqrt(best_f1 * (1 - best_f1) / max(target.sum(), 1))
    candidates = (
        threshold
        for threshold, f1_score in f1_scores.items()
        if f1_score >= best_f1 - std_error
    )
    selected = min(candidates, key=lambda threshold: abs(threshold - 0.5))
    return selected, f1_scores[selected]
