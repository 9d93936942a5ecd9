import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents_df, random_text, add_conflicting_columns
from tests.support import collect_rows, read_table_rows
from trialmill.scale.staging import stage


def test_each_stage_processes_previous_stage_output(spark, sample_folder):
    # The toxic text is synthetic test data.
    toxic_text = f"{random_text(1, 40)} stupid idiot, pathetic loser"
    texts = [random_text(n, 60) for n in range(10)] + [
        toxic_text,
        random_text(2, 60).replace(" ", "\n"),
        random_text(3, 62),
    ]
    docs = make_documents_df(
        spark, [*texts, None, ""], source=["a", "b", None] * 5, lang=[None] * 15
    )
    docs = add_conflicting_columns(
        docs.union(docs.where("doc_id = 0")), "kept size file flagged token_ids"
    )
    input_columns, ids_by_stage = docs.columns, []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = stage(stage_fn(spark, docs, sample_folder))
        ids_by_stage.append(sorted(row["doc_id"] for row in collect_rows(docs)))
    assert ids_by_stage[:3] == [
        [0, *range(10), 11, 12, 13, 14],
        [*range(10), 12, 13],
        [*range(10), 13],
    ]
    assert Counter(doc_id % 3 for doc_id in ids_by_stage[3]) == {0: 8, 1: 5, 2: 2}
    assert ids_by_stage[4] == ids_by_stage[3]


@pytest.mark.parametrize(
    "texts", [[], [random_text(1, 100_000)]], ids=["no rows", "a very long text"]
)
def test_all_stages_handle_empty_input_and_long_text(spark, data_dir, texts):
    docs = make_documents_df(spark, texts, source=[None] * len(texts))
    for _, stage_fn in corpus_pipeline.STAGES:
        docs = stage(stage_fn(spark, docs, str(data_dir / "sf0.001")))
    assert {row["decoded_sha256"] for row in collect_rows(docs)} == {
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    }


def test_run_tokenises_deduplicated_texts_without_truncation(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_table_rows(data_dir / "sf0.001", "documents")
    }
    rows = collect_rows(corpus_pipeline.run(spark, str(data_dir / "sf0.001")))
    for row in rows:
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
        )
    assert (
        len(rows) > 150
        and max(Counter(row["decoded_sha256"] for row in rows).values()) == 2
    )
