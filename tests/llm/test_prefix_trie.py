# All chat turns in these tests are synthetic.
import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, collect_rows, settings
from trialmill.llm.double_array import FREE, ROOT, DoubleArrayTrie
from trialmill.llm.prefix_trie import ShardingConfig, build_trie
from trialmill.scale.groups import MAX_GROUP_ROWS


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def reference_nodes(conversations):
    """Compute the expected node statistics for every conversation prefix by brute force."""
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = defaultdict(int)
    subtree = defaultdict(list)
    for node in conv_ids_by_prefix:
        child_counts[node[:-1]] += bool(node)
        for depth in range(len(node) + 1):
            subtree[node[:depth]].append(node)

    def build_row(node):
        terminal_ids = ",".join(
            str(n)
            for n in conv_ids_by_prefix[node]
            if len(conversations[n]) == len(node)
        )
        return {
            "conv_id": conv_ids_by_prefix[node][0],
            "depth": len(node),
            "parent_conv_id": conv_ids_by_prefix[node[:-1]][0] if node else None,
            "n_convs": len(conv_ids_by_prefix[node]),
            "n_children": child_counts[node],
            "n_leaves": sum(
                not child_counts[descendant] for descendant in subtree[node]
            ),
            "saved_tokens": sum(
                (len(conv_ids_by_prefix[x]) - 1) * len(x[-1][1])
                for x in subtree[node]
                if x
            ),
            "ends_sha256": hashlib.sha256(terminal_ids.encode()).hexdigest(),
        }

    return [build_row(node) for node in conv_ids_by_prefix]


def flatten_sequences(sequences):
    symbols = np.array([symbol for seq in sequences for symbol in seq], np.int64)
    return symbols, np.cumsum([0, *map(len, sequences)])


sequences = st.lists(
    st.lists(st.integers(0, 5) | st.integers(0, 700), max_size=6), max_size=60
)


@given(sequences, sequences)
@example_settings(max_examples=150, deadline=None, database=None, derandomize=True)
def test_double_array_has_exactly_one_state_per_prefix(stored, extra_lookups):
    trie = DoubleArrayTrie(*flatten_sequences(stored))
    lookups = stored + extra_lookups
    stored_prefixes = {tuple(seq[: n + 1]) for seq in stored for n in range(len(seq))}
    prefixes = [tuple(seq[: n + 1]) for seq in lookups for n in range(len(seq))]
    state_by_prefix = {
        (): ROOT,
        **dict(zip(prefixes, trie.walk(*flatten_sequences(lookups)))),
    }
    assert {
        prefix for prefix, state in state_by_prefix.items() if state > ROOT
    } == stored_prefixes
    assert (
        np.count_nonzero(trie.check != FREE)
        == len({state_by_prefix[x] for x in stored_prefixes})
        == len(stored_prefixes)
    )
    for prefix in stored_prefixes:
        state, parent = state_by_prefix[prefix], state_by_prefix[prefix[:-1]]
        assert (trie.check[state], trie.base[parent] + prefix[-1]) == (parent, state)


def test_double_array_is_densely_packed():
    rng = random.Random(0)
    stored = [
        [rng.randrange(3000), *rng.choices(range(20_000), k=4)] for _ in range(8000)
    ]
    used_slots = np.flatnonzero(
        DoubleArrayTrie(*flatten_sequences(stored)).check != FREE
    )
    assert len(used_slots) > 0.9 * used_slots.max()


@pytest.mark.parametrize(
    ("sharding", "max_rows"),
    [
        (ShardingConfig(), "1000000"),
        (ShardingConfig(3, 600), "1000000"),
        (ShardingConfig(2, 1), "400"),
    ],
)
def test_nodes_are_independent_of_sharding_and_group_size(spark, sharding, max_rows):
    rng = random.Random(3)
    messages = [
        ("user", "a"),
        ("user", "bb"),
        ("assistant", "a"),
        ("usera", ""),
        ("tool", "é😀" * 9),
    ]
    conversations = {
        n * 7 - 90: rng.choices(messages[: 2 + n % 4], k=rng.randint(0, 7))
        for n in range(150)
    }
    long_conv = rng.choices(messages, k=70)
    conversations |= {
        2000: long_conv[:60],
        2001: long_conv,
        1999: long_conv[:33] + messages,
        2002: long_conv,
    }
    conversations |= {10 ** (4 + n % 2) + n: messages[:2] for n in range(90)}
    rows = [
        (conv_id, 2 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    turns_df = add_conflicting_columns(
        make_turns_df(spark, rng.sample(rows, len(rows))),
        "digest size node depth place",
    )
    conv_ids_df = spark.createDataFrame([(n,) for n in conversations], "conv_id long")
    with settings(spark, {MAX_GROUP_ROWS: max_rows}):
        trie = build_trie(turns_df, conv_ids_df, sharding=sharding)
        assert_same_rows(
            trie.with_end_digests().drop("node"), reference_nodes(conversations)
        )
    id_chunks = [row["conv_ids"] for row in collect_rows(trie.ends)]
    assert sorted(n for chunk in id_chunks for n in chunk) == sorted(conversations)
    assert sharding == ShardingConfig() or max(map(len, id_chunks)) < 20


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "😀" * 200_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 6, "user", long_text),
    ]
    rows += [
        (3, None, "", None),
        (3, 1, "user", long_text + "!"),
        (None, 0, "user", "lost"),
    ]
    rows += [(4, 0, "user", "x")] * 2
    expected = {
        n: [("", ""), ("user", long_text + "!" * (n == 3))] for n in (1, 2, 3)
    } | {4: [("user", "x")] * 2}
    assert_same_rows(
        build_trie(make_turns_df(spark, rows)).with_end_digests().drop("node"),
        reference_nodes(expected),
    )

    tied_rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "yy"),
        (2, 0, "user", "yy"),
        (2, 0, "user", "x"),
    ]
    nodes_df = build_trie(
        make_turns_df(spark, tied_rows), size="length(role)"
    ).nodes.orderBy("depth")
    assert nodes_df.select("n_convs", "saved_tokens").collect() == [
        (2, 8),
        (2, 8),
        (2, 4),
    ]


def test_handles_empty_turns(spark):
    assert collect_rows(build_trie(make_turns_df(spark, [])).with_end_digests()) == []
    root_only_trie = build_trie(
        make_turns_df(spark, []), spark.range(8, 12).toDF("conv_id")
    )
    assert_same_rows(
        root_only_trie.with_end_digests().drop("node"),
        reference_nodes(dict.fromkeys(range(8, 12), [])),
    )
