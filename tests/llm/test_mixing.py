import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_rows, settings, read_table_rows
from trialmill.llm import mixing, queries


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: 2 * sizes[s] for s in uncapped if scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def assert_mix(rows, docs):
    assert len(rows) == len(docs)
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        source, text = docs[row["doc_id"]]
        assert row["size"] == len(split_words(text)) and row["taken"] in (
            0,
            row["size"],
            2 * row["size"],
        )
        sizes[source] += row["size"]
        sampled_sizes[source] += row["taken"]
        max_doc_sizes[source] = max(max_doc_sizes[source], row["size"])
    targets = reference_targets(sizes)
    for row in rows:
        source = docs[row["doc_id"]][0]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            abs(sampled_sizes[source] - targets[source])
            <= max_doc_sizes[source] / 2 + 1e-6
        )


def test_targets_are_capped_redistributed_and_met(spark):
    rng = random.Random(6)
    sources = rng.choices(
        ["hot", "Z", "a", "", "é", "😀", "￿", None], [20, *[3] * 7], k=300
    )
    docs = [(source, "w " * rng.randint(0, 900)) for source in sources]
    docs += [("hot", text) for text in EDGE_CASE_TEXTS] + [("wordless", None)]
    docs_df = make_documents_df(
        spark, [text for _, text in docs], source=[source for source, _ in docs]
    )
    plan = collect_rows(queries.build_curriculum(docs_df).plan().orderBy("doc_id"))
    assert_mix(plan, dict(enumerate(docs)))
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            collect_rows(
                queries.build_curriculum(docs_df.repartition(5))
                .plan()
                .orderBy("doc_id")
            )
            == plan
        )


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    docs = make_documents_df(
        spark, ["w"] * 301, source=["rising", "flat", "late"] * 100 + ["other"]
    )
    schedules = mixing.schedule_by_name(
        {"rising": (0, 2), "flat": (1, 1, 1), "late": (0, 0, 4)}
    )
    draws = collect_rows(mixing.Curriculum(docs, schedules).draws())
    assert len(draws) == 300 and draws == sorted(
        draws, key=lambda draw: draw["position"]
    )
    quantiles = [(n + 0.5) / 100 for n in range(100)]
    inverse_cdfs = {
        "rising": lambda q: q**0.5,
        "flat": lambda q: q,
        "late": lambda q: (1 + q**0.5) / 2,
    }
    for source, inverse_cdf in inverse_cdfs.items():
        positions = [
            draw["position"] for draw in draws if draw["document"]["source"] == source
        ]
        assert positions == pytest.approx(list(map(inverse_cdf, quantiles)))


def test_sampling_preserves_columns_and_duplicate_rows(spark):
    docs = make_documents_df(
        spark, ["a b", "a b", "c", None], doc_id=[1, 1, None, 3], source=[None] * 4
    )
    docs = add_conflicting_columns(docs, "size position document target bucket")
    curriculum = mixing.Curriculum(
        docs, mixing.schedule_round_robin((1, 1)), budget=5, max_epochs=2
    )
    sampled_df = curriculum.draws().select("document.*")
    assert sampled_df.columns == docs.columns
    assert Counter(
        (row["doc_id"], row["size"]) for row in collect_rows(sampled_df)
    ) == {
        (1, "clash"): 4,
        (None, "clash"): 2,
    }


def test_empty_table_and_invalid_schedule(spark):
    assert (
        collect_rows(
            queries.build_curriculum(make_documents_df(spark, [], source=[])).plan()
        )
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        mixing.schedule_round_robin((1, -1))


def test_query_mixes_sample_documents(spark, sample_folder):
    docs = {
        doc["doc_id"]: (doc["source"], doc["text"])
        for doc in read_table_rows(sample_folder, "documents")
    }
    assert_mix(collect_rows(queries.source_mix(spark, sample_folder)), docs)
