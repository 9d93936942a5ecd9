import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, connect_duckdb, collect_rows, settings
from trialmill.llm import queries
from trialmill.llm.exact_dedup import SHA_256, DuplicateIndex, drop_exact_duplicates

INITIAL_BATCH = dict(
    enumerate([*EDGE_CASE_TEXTS, "a b", "a\t\n b", " a b", "a c", "A b", "a c"], 100)
)
INCREMENTAL_BATCH = {
    1: "a  b",
    2: "a d",
    200: "a c",
    201: None,
    202: EDGE_CASE_TEXTS[-1],
}


def write_batch(directory, filename, texts):
    directory.mkdir(exist_ok=True)
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        directory / filename,
    )


def assert_dedup_results(result_df, texts):
    normalised = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        for doc_id, text in texts.items()
    }
    groups = {
        doc_id: [other_id for other_id in normalised if normalised[other_id] == text]
        for doc_id, text in normalised.items()
    }
    actual = {
        doc_id: (row["keep_id"], row["group_size"], row["kept"])
        for doc_id, row in collect_by_id(result_df).items()
    }
    assert actual == {
        doc_id: (min(ids), len(ids), doc_id == min(ids))
        for doc_id, ids in groups.items()
    }


@pytest.mark.parametrize(
    "digest", [SHA_256, "binary(left(content, 1))"], ids=["strong", "colliding"]
)
def test_state_survives_restart_and_hash_matches_are_verified(spark, tmp_path, digest):
    source_dir = tmp_path / "new documents [1]"
    write_batch(source_dir, "b.parquet", INITIAL_BATCH)
    assert_dedup_results(
        DuplicateIndex(spark, source_dir, tmp_path / "index", digest).refresh(),
        INITIAL_BATCH,
    )
    write_batch(source_dir, "a.parquet", INCREMENTAL_BATCH)
    assert_dedup_results(
        DuplicateIndex(spark, source_dir, tmp_path / "index", digest).refresh(),
        INITIAL_BATCH | INCREMENTAL_BATCH,
    )
    assert list((tmp_path / "index/checkpoint/state").rglob("*.changelog"))


def test_replaying_uncommitted_batch_is_idempotent(spark, tmp_path):
    class FailingIndex(DuplicateIndex):
        def store(self, batch):
            super().store(batch)
            raise RuntimeError("lost before the commit")

    write_batch(tmp_path / "in", "a.parquet", INITIAL_BATCH)
    with pytest.raises(StreamingQueryException):
        FailingIndex(spark, tmp_path / "in", tmp_path / "index").refresh()
    assert_dedup_results(
        DuplicateIndex(spark, tmp_path / "in", tmp_path / "index").refresh(),
        INITIAL_BATCH,
    )


def test_texts_are_fetched_once_across_micro_batches(spark, tmp_path):
    class CountingIndex(DuplicateIndex):
        n_batches, fetched = 0, []

        def store(self, batch):
            self.n_batches += 1
            super().store(batch)

        def _fetch(self, locators):
            self.fetched.append(super()._fetch(locators).count())
            return super()._fetch(locators)

    texts = {n: f"text {n * n % 37}" for n in range(200)}
    for start in range(0, 200, 10):
        write_batch(
            tmp_path / "in",
            f"{start}.parquet",
            {n: texts[n] for n in range(start, start + 10)},
        )
    index = CountingIndex(spark, tmp_path / "in", tmp_path / "index")
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_dedup_results(index.refresh(batch_bytes=1), texts)
    assert_dedup_results(index.result(), texts)
    assert (index.n_batches, index.fetched) == (20, [200])


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_documents_df(
        spark, ["a", "a", "a", "b", None, ""], doc_id=[None, 7, 7, None, 2, 3]
    )
    docs = add_conflicting_columns(docs, "file row kept digest others _metadata")
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual = [
        (row["doc_id"], row["text"], row["file"]) for row in collect_rows(deduped_df)
    ]
    assert sorted(actual, key=str) == [
        (2, None, "clash"),
        (7, "a", "clash"),
        (None, "b", "clash"),
    ]


@pytest.mark.parametrize("left_out, in_place", [(None, True), (1, False)])
def test_only_unmodified_scan_is_indexed_in_place(spark, tmp_path, left_out, in_place):
    write_batch(
        tmp_path / "50% of the crawl",
        "delivered.parquet",
        {1: "a b", 2: "a\tb", 3: "c"},
    )
    docs = spark.read.parquet(str(tmp_path / "50% of the crawl"))
    deduped_df = drop_exact_duplicates(
        docs.where(f"doc_id != {left_out}") if left_out else docs
    )
    assert set(collect_by_id(deduped_df)) == ({2, 3} if left_out else {1, 3})
    assert (
        any(file.endswith("delivered.parquet") for file in deduped_df.inputFiles())
        == in_place
    )


def test_empty_table(spark):
    assert collect_rows(drop_exact_duplicates(make_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_folder):
    expected = (
        connect_duckdb(sample_folder)
        .sql(queries.get_reference_sql("exact_copies"))
        .to_arrow_table()
    )
    assert_same_rows(queries.exact_copies(spark, sample_folder), expected.to_pylist())
