"""Test that archive lookups stay efficient as batches accumulate."""

import math
import random

import pytest

from trialmill.sinks import archive
from trialmill.sinks.archive import Archive, find_compaction_start


def delivery(spark, batch_id, *keys):
    return spark.sql(
        f"SELECT explode(array({', '.join(map(repr, keys))})) AS key, {batch_id} AS number"
    )


def keys(spark, *lookup_keys):
    return delivery(spark, 0, *lookup_keys).select("key")


@pytest.mark.parametrize(
    "size_of",
    [
        lambda n: 50,
        lambda n: n + 1,
        lambda n: 5000 - n,
        lambda n: 10 ** random.Random(n).randrange(6),
    ],
)
def test_part_count_and_write_amplification_grow_logarithmically(size_of):
    part_sizes, n_rewritten = [], 0
    for batch_id in range(5000):
        part_sizes.append(size_of(batch_id))
        if (start := find_compaction_start(part_sizes)) is not None:
            part_sizes[start:] = [sum(part_sizes[start:])]
            n_rewritten += part_sizes[-1]
        assert len(part_sizes) <= 1 + math.log(sum(part_sizes) / part_sizes[-1], 4 / 3)
        assert len(part_sizes) <= 25
    assert n_rewritten <= math.log(sum(part_sizes), 4) * sum(part_sizes)


def test_lookup_prunes_files_after_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "FILE_ROWS", 40)
    store = Archive(spark, tmp_path / "archive [1]", ["key"])
    for batch_id in range(21):
        added_df = store.add(
            delivery(spark, batch_id, "always", *(f"k{batch_id}-{n}" for n in range(9)))
        )
    assert added_df.count() == 10
    assert [part.n_rows for part in store.parts()] == [160, 40, 10]
    assert store.read().distinct().count() == store.read().count() == 210

    def lookup(*lookup_keys):
        df = store.read(among=keys(spark, *lookup_keys))
        return len(df.inputFiles()), sorted(
            row.number for row in df.collect() if row.key in lookup_keys
        )

    assert lookup("k3-3") == (1, [3])
    assert lookup("always") == (3, list(range(21)))
    assert lookup(*(f"new{n}" for n in range(500))) == (0, [])
    monkeypatch.setattr(archive, "MAX_LISTED_FILES", 2)
    assert lookup("always") == (6, list(range(21)))


def test_index_scan_does_not_grow_with_archive_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "SHARD_KEYS", 50)
    index_scans, original_scan = [], Archive._scan

    def record_index_scan(self, schema, names):
        df = original_scan(self, schema, names)
        index_scans.extend([df] if "_file" in schema.names else [])
        return df

    def lookup(*lookup_keys):
        rows = store.read(among=keys(spark, *lookup_keys)).collect()
        return (
            sorted(row.key for row in rows if row.key in lookup_keys),
            index_scans[-1].count(),
        )

    monkeypatch.setattr(Archive, "_scan", record_index_scan)
    for n_keys in (200, 3000):
        store = Archive(spark, tmp_path / f"archive [{n_keys}]", ["key"])
        store.add(spark.range(n_keys).toDF("key"))
        matched_keys, n_entries = lookup(7)
        assert matched_keys == [7] and n_entries < 80

    store.add(spark.range(2990, 3100).toDF("key"))
    store.add(spark.range(7, 8).toDF("key"))
    assert [part.n_shards > 1 for part in store.parts()] == [True, True, False]
    matched_keys, n_entries = lookup(7, 2995, 3099, -1)
    assert matched_keys == [7, 7, 2995, 2995, 3099] and n_entries < 400
    monkeypatch.setattr(archive, "MAX_LISTED_FILES", 3)
    assert lookup(7, 2995, 3099, -1) == (matched_keys, 3111)


def test_lookup_in_empty_shard_returns_no_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "SHARD_KEYS", 1)
    store = Archive(spark, tmp_path, ["key", "number"])
    store.add(delivery(spark, 1, *"abcdefghijkl"))
    assert (
        len(list(tmp_path.glob("*/delivered/index/_shard=*")))
        < store.parts()[0].n_shards
    )
    assert store.read(among=delivery(spark, 2, *map(str, range(200)))).collect() == []
    assert ("c", 1) in store.read(among=delivery(spark, 1, "c")).collect()


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    store = Archive(spark, tmp_path, ["key"])
    store.add(delivery(spark, 0, "a").limit(0))
    assert store.read(among=keys(spark, "a")).collect() == []
    store.add(delivery(spark, 1, "a"))
    next_batch_df = delivery(spark, 2, *"abc").selectExpr("*", "true AS late")
    original_write = Archive._write

    def interrupt_compaction(self, version, name, df):
        part = original_write(self, version, name, df)
        if name == "merged":
            raise KeyboardInterrupt
        return part

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Archive, "_write", interrupt_compaction)
        store.add(next_batch_df)
    assert store.read().collect() == [("a", 1)]
    store.add(next_batch_df)
    assert sorted(store.read().collect()) == [
        ("a", 1, None),
        *((key, 2, True) for key in "abc"),
    ]
    assert len(store.parts()) == 1
