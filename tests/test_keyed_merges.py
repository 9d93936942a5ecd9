"""Test that KeyedTable upserts, deletes and compaction preserve dictionary semantics."""

import random

import pytest

from trialmill.sinks.keyed import KeyedTable


def rows(spark, *records):
    values_sql = ", ".join(map(str, [(0, 0, 0), *records]))
    return (
        spark.sql(f"FROM VALUES {values_sql} t(key, issued, value)")
        .where("key > 0")
        .coalesce(1)
    )


@pytest.mark.parametrize(("newest_by", "found_by"), [(None, ["key"]), ("issued", [])])
def test_random_upserts_and_deletes_match_reference_dict(
    spark, tmp_path, newest_by, found_by
):
    rng = random.Random(5)
    table = KeyedTable(spark, tmp_path, ["key"], newest_by, found_by)
    expected = {}
    for batch_id in range(14):
        versions = {key: rng.randrange(4) for key in rng.sample(range(1, 10), 3)}
        updates = {
            key: [(key, versions[key], batch_id)] * rng.randrange(3) for key in versions
        }
        affected_keys = rows(spark, *((key, versions[key], 0) for key in versions))
        table.replace(
            rows(spark, *(row for key_rows in updates.values() for row in key_rows)),
            affected_keys,
        )
        for key in updates:
            if (
                not newest_by
                or key not in expected
                or versions[key] >= expected[key][0]
            ):
                expected[key] = versions[key], updates[key]
        assert sorted(table.read().collect()) == sorted(
            row for _, key_rows in expected.values() for row in key_rows
        )
    assert len(table.parts()) <= 5
    lookup_keys = list(expected)[:4]
    lookup_df = rows(spark, *((key, 0, 0) for key in lookup_keys)).select("key")
    assert sorted(table.read(lookup_df).collect()) == sorted(
        row for key in lookup_keys for row in expected[key][1]
    )


def test_small_upserts_do_not_rewrite_large_part_or_restore_deleted_key(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.reset(rows(spark, *((key, 0, 0) for key in range(1, 101))))
    (large_part,) = table.parts()
    table.replace(rows(spark), touched=rows(spark, (1, 0, 0)))
    for batch_id in range(6):
        table.replace(rows(spark, (2, 0, batch_id)))
    assert table.parts()[0] == large_part
    assert [part.n_rows for part in table.parts()] == [100, 2, 1, 1, 1]
    assert table.read().where("key < 3").collect() == [(2, 0, 5)]

    table.compact()
    assert [part.n_rows for part in table.parts()] == [99]
    assert table.read().where("key < 3").collect() == [(2, 0, 5)]


def test_empty_table_can_be_compacted_and_reset_with_new_schema(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], found_by=["key"])
    table.replace(rows(spark, (1, 0, 0)))
    table.replace(rows(spark), touched=rows(spark, (1, 0, 0)))
    for _ in range(2):
        table.compact()
        assert (table.parts(), table.read().collect()) == ([], [])
    table.reset(spark.sql("SELECT 2 AS key, 'b' AS name"))
    assert [row.asDict() for row in table.read().collect()] == [{"key": 2, "name": "b"}]
