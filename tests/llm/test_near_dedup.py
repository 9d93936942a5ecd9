import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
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
from trialmill.llm import near_dedup, queries
from trialmill.llm.components import connected_components
from trialmill.llm.near_dedup import drop_near_duplicates, near_duplicates
from trialmill.llm.shingles import MinMaxHasher, SimilarityConfig

ASCII_LOWERCASE_MAP = {letter: letter + 32 for letter in range(65, 91)}


def brute_force_near_duplicates(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in texts}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingles.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= 75 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            min_id, max_id = sorted((components[id_a], components[id_b]))
            components = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in components.items()
            }
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for doc_id, component_id in components.items()
    }


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_groups_match_brute_force(spark):
    rng = random.Random(7)
    passage = random_text(1, 80)
    long_text_words = random_text(2, 400).split()
    texts = [
        *(
            apply_random_edits(random_text(3, 100), rng, rng.randint(1, 3))
            for _ in range(120)
        ),
        *(f"{passage} {random_text(100 + n, rng.randint(5, 60))}" for n in range(80)),
        *(" ".join(long_text_words[n : n + 100]) for n in range(0, 300, 10)),
        *(random_text(4, n) for n in (7, 8)),
        *(random_text(5, n) for n in (78, 104)),
        *[
            "Tiny TEXT",
            "tiny\ntext",
            "É",
            "é",
            "x x x x x",
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    ]
    rng.shuffle(texts)
    result_df = near_duplicates(make_documents_df(spark, texts), tile_shingles=4000)
    assert collect_by_id(result_df) == brute_force_near_duplicates(
        dict(enumerate(texts))
    )


def test_shared_boilerplate_does_not_create_large_tiles(spark, monkeypatch):
    passage = random_text(1, 100)
    template = random_text(2, 100)
    notice = random_text(3, 60)
    near_misses = [
        f"{passage} {random_text(100 + n, 70)} {random_text(200 + 2 * n + variant, 32)}"
        for n in range(30)
        for variant in range(2)
    ]
    templated_texts = [
        f"{template} {random_text(300 + n, 31 - n % 25)}" for n in range(100)
    ]
    texts_with_notice = [f"{notice} {random_text(400 + n, 22)}" for n in range(60)]
    texts = [*near_misses, *templated_texts, *texts_with_notice, *[notice] * 40]
    captured_inputs = []
    original_links_in_tiles = near_dedup._links_in_tiles
    monkeypatch.setattr(
        near_dedup,
        "_links_in_tiles",
        lambda df, *args: captured_inputs.append(collect_rows(df))
        or original_links_in_tiles(df, *args),
    )
    result_df = near_duplicates(make_documents_df(spark, texts))
    assert collect_by_id(result_df) == brute_force_near_duplicates(
        dict(enumerate(texts))
    )
    groups = {(row["area"], row["group_id"]) for row in captured_inputs[0]}
    assert max(Counter(area for area, _ in groups).values()) == 1


def make_templated_texts(n_texts):
    """Generate texts from one template with eight slots. Each slot value occurs about ten times."""
    rng = random.Random(n_texts)
    template = random_text(9, 200).split()
    slots = {12 + 24 * n for n in range(8)}
    return [
        " ".join(
            f"{position}-{rng.randrange(n_texts // 10)}" if position in slots else word
            for position, word in enumerate(template)
        )
        for _ in range(n_texts)
    ]


def test_templated_texts_are_compared_only_when_sharing_a_slot_value(
    spark, monkeypatch
):
    texts = make_templated_texts(500)
    tile_row_counts = []
    original_spread = near_dedup.spread

    def counting_spread(df, *keys):
        tile_row_counts.extend([df.count()] if "low" in keys else [])
        return original_spread(df, *keys)

    monkeypatch.setattr(near_dedup, "spread", counting_spread)
    result = collect_by_id(
        near_duplicates(make_documents_df(spark, texts), tile_shingles=10_000)
    )
    assert result == brute_force_near_duplicates(dict(enumerate(texts)))
    assert sum(not row["kept"] for row in result.values()) > 20
    # With a single `area`, each text would be replicated to twenty tiles, and more as the corpus grows.
    assert tile_row_counts[0] <= 16 * len(texts)


def test_min_max_signatures_are_unbiased_with_half_the_permutations():
    texts = [random_text(1, n).encode() for n in (7, 10)]
    estimates = []
    for seed in range(400):
        hasher = MinMaxHasher(SimilarityConfig(seed=seed))
        signature_a, signature_b = (
            hasher.signature(hasher.hashes(text)) for text in texts
        )
        assert (signature_a[:120] < signature_a[120:]).all()
        estimates.append((signature_a == signature_b).mean())
    assert np.mean(estimates) == pytest.approx(3 / 6, abs=0.005)
    assert np.var(estimates) < 0.5 * 0.5 / 240


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(8).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((200, n) for n in range(100, 200)),
        (300, 300),
        (None, 1),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long").coalesce(2)
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 60), 0
    ) | dict.fromkeys(range(101, 201), 100)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [
        random_text(1, 50),
        random_text(1, 50),
        random_text(1, 52),
        None,
        "",
        "a",
        "b",
    ]
    docs = make_documents_df(spark, texts, doc_id=[1, 1, 2, 3, 4, None, None])
    docs = add_conflicting_columns(docs, "kept copy whole component_id")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row["doc_id"] for row in collect_rows(deduped_df)), key=str) == [
        1,
        3,
        4,
        None,
        None,
    ]


def test_empty_table(spark):
    assert collect_rows(near_duplicates(make_documents_df(spark, []))) == []


def test_query_groups_sample_documents(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_table_rows(data_dir / "sf0.001", "documents")
    }
    assert collect_by_id(
        queries.near_duplicate_groups(spark, data_dir / "sf0.001")
    ) == brute_force_near_duplicates(texts)
