# These tests use synthetic nonsense words in place of real insults and threats.
import math
import random
from collections import Counter

import numpy as np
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
from trialmill.llm import queries, toxicity
from trialmill.llm.word_splits import SPLIT_PATTERN

CATEGORIES = ["insult", "threat", "toxic"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, insult int, threat int, toxic int"
    ).coalesce(1)


def make_synthetic_corpus(seed, size):
    rng = random.Random(seed)
    vocabulary = random_text(0, 200).split()
    for n in range(size):
        insult = int(rng.random() < 0.2)
        threat = int(rng.random() < 0.15)
        suffix = random_text(seed + n, 1)
        words = (
            rng.choices(vocabulary, k=40)
            + [f"Zorbly{suffix}"] * insult
            + ["vexyou"] * threat
        )
        yield " ".join(words), (n, insult, threat, insult | threat)


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = zip(*make_synthetic_corpus(1, 400))
    partial_labels = [
        (n, None, threat, toxic) if n % 9 == 0 else (n, insult, threat, toxic)
        for n, insult, threat, toxic in labels
    ]
    edge_case_labels = [
        *partial_labels[:5],
        (None, 1, 1, 1),
        (999, 1, 1, 1),
        (400, 0, 0, 0),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*texts, None]), "labels fold toxic"
    )
    return toxicity.train_classifier_chain(
        docs_df,
        make_labels_df(spark, partial_labels + edge_case_labels),
        CATEGORIES,
        toxicity.TrainingConfig(max_examples=350),
    )


def test_flags_unseen_documents_by_category(spark, chain):
    texts, labels = zip(*make_synthetic_corpus(1000, 200))
    result = collect_by_id(toxicity.score(make_documents_df(spark, texts), chain))
    for n, *true_labels in labels:
        assert result[n]["flagged"] == [
            name for name, label in zip(CATEGORIES, true_labels) if label
        ]


def test_downstream_models_use_upstream_probabilities(chain):
    assert [len(link.model.chain_weights) for link in chain.links] == [1, 2, 3]
    assert (chain.links[2].model.chain_weights[1:] > 2).all()
    assert all(link.held_out_f1 > 0.95 for link in chain.links)


def test_overfit_category_gets_low_chain_weight(spark):
    random_labels = random.Random(2).choices([0, 1], k=200)
    docs_df = make_documents_df(spark, [random_text(n, 3) for n in range(200)])
    labels_df = make_labels_df(
        spark, [(n, label, 0, label) for n, label in enumerate(random_labels)]
    )
    overfit_config = toxicity.TrainingConfig(min_evidence=0, l1=0)
    insult_link, threat_link, toxic_link = toxicity.train_classifier_chain(
        docs_df, labels_df, CATEGORIES, overfit_config
    ).links
    assert insult_link.model.term_weights.any() and insult_link.held_out_f1 < 0.5
    assert toxic_link.model.chain_weights[1] < 1
    assert not threat_link.model.term_weights.any()


def reference_window_features(text, terms):
    """Yield the square-root term counts for each sliding window of the text."""
    words = regex.findall(SPLIT_PATTERN, (text or "").lower())
    stride = toxicity.WINDOW_WORDS // 2
    for start in range(0, max(len(words) - stride, 1), stride):
        window = [word.strip() for word in words[start : start + 2 * stride]]
        counts = Counter(
            window
            + [
                f"{word[:n]}*"
                for word in window
                for n in toxicity.STEM_LENGTHS
                if len(word) > n
            ]
        )
        yield np.sqrt([counts[term] for term in terms])


def reference_probability(model, text, terms, upstream_probs):
    max_window_score = max(
        features @ model.term_weights
        for features in reference_window_features(text, terms)
    )
    return 1 / (
        1 + math.exp(-max_window_score - model.chain_weights @ [1, *upstream_probs])
    )


def test_scores_match_reference_at_any_toxic_term_position(spark, chain):
    filler = random_text(0, 700).split()
    texts = [
        " ".join([*filler[:n], "vexyou", "zorblyx", *filler[n:]])
        for n in (0, 127, 255, 383, 640, 700)
    ]
    texts += [" ".join(filler[:n]) + " vexyou" for n in (127, 128, 255, 256, 384)]
    result = collect_by_id(
        toxicity.score(make_documents_df(spark, texts + EDGE_CASE_TEXTS[:-1]), chain)
    )
    for n, text in enumerate(texts + EDGE_CASE_TEXTS[:-1]):
        expected = []
        for link in chain.links:
            expected.append(
                reference_probability(link.model, text, chain.terms, expected)
            )
        assert [p for _, p in result[n]["probabilities"]] == pytest.approx(expected)
        assert ("toxic" in result[n]["flagged"]) == (n < len(texts))


def test_downstream_models_train_on_out_of_fold_predictions(spark, monkeypatch):
    texts, labels = zip(*make_synthetic_corpus(5, 120))
    docs_df = make_documents_df(spark, texts)
    fit_calls = []
    original_fit = toxicity._fit_to_windows

    def recording_fit(*args):
        fit_calls.append((original_fit(*args), *args[2:5]))
        return fit_calls[-1][0]

    monkeypatch.setattr(toxicity, "_fit_to_windows", recording_fit)
    monkeypatch.setattr(toxicity, "_MAX_SWEEPS", 2)
    with pytest.warns(RuntimeWarning, match="did not converge"):
        chain = toxicity.train_classifier_chain(
            docs_df,
            make_labels_df(spark, labels),
            ["threat", "toxic"],
            toxicity.TrainingConfig(folds=3),
        )
    examples = sorted(docs_df.selectExpr("xxhash64(text)", "text").collect())
    chain_inputs = fit_calls[-1][1]
    for n, (text_hash, text) in enumerate(examples):
        model, _, _, train_mask = fit_calls[text_hash % 3]
        assert not train_mask[n]
        assert chain_inputs[n, 1] == pytest.approx(
            reference_probability(model, text, chain.terms, [])
        )


def test_drop_flagged_preserves_edge_case_rows_and_all_columns(spark, chain):
    texts = [
        "vexyou now",
        "vexyou now",
        random_text(5, 5000) + " vexyou" * 150,
        "fine",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents_df(
        spark, texts, doc_id=[0, 0, None, None, *range(4, len(texts))]
    )
    docs_df = add_conflicting_columns(docs_df, "flagged probabilities p")
    filtered_df = toxicity.drop_flagged(docs_df, chain, ["toxic"])
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        (row["text"] for row in collect_rows(filtered_df)), key=str
    ) == sorted(texts[3:], key=str)


def test_chain_trained_on_empty_input_flags_nothing(spark):
    empty_df = make_documents_df(spark, [])
    untrained_chain = toxicity.train_classifier_chain(
        empty_df, make_labels_df(spark, []), CATEGORIES
    )
    assert collect_rows(toxicity.score(empty_df, untrained_chain)) == []
    assert (
        collect_rows(
            toxicity.score(make_documents_df(spark, ["vexyou", None]), untrained_chain)
        )[0]["flagged"]
        == []
    )


def test_held_out_accuracy_on_stored_labels(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    docs_df = queries.table(spark, dataset_dir)
    labels_df = queries.table(spark, dataset_dir, "labels").where("doc_id % 4 != 0")
    chain = toxicity.train_classifier_chain(docs_df, labels_df, ["toxic"])
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(dataset_dir, "documents")
    }
    held_out = {0: [], 1: []}
    for row in read_table_rows(dataset_dir, "labels"):
        if row["doc_id"] % 4 == 0:
            held_out[row["toxic"]].append(texts[row["doc_id"]])
    non_toxic_words = " ".join(held_out[0]).split()
    rng = random.Random(0)

    def compute_flag_rate(label, n_added):
        starts = (
            rng.randrange(len(non_toxic_words) - n_added) for _ in held_out[label]
        )
        padded_texts = [
            " ".join([text, *non_toxic_words[n : n + n_added]])
            for text, n in zip(held_out[label], starts)
        ]
        return np.mean(
            [
                bool(row["flagged"])
                for row in collect_rows(
                    toxicity.score(make_documents_df(spark, padded_texts), chain)
                )
            ]
        )

    for n_added in (0, 5000):
        assert (
            compute_flag_rate(1, n_added) > 0.85
            and compute_flag_rate(0, n_added) < 0.01
        )
