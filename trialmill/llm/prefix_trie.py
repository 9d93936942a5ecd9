"""Build a prefix trie of conversation turns to estimate the savings from a prefix cache.

1. Each turn is hashed, and each conversation becomes the *path* of its turn digests. Long
   conversations are split into segments, each prefixed with a hash of all preceding turns.
2. Spark range-partitions and sorts the paths to colocate common prefixes. Each task splits its
   partition into *shards* of bounded size, builds a double-array trie per shard and emits its nodes.
3. A node can occur in multiple shards only if it is on a shard's first or last path, or on a
   multi-segment conversation. These paths are *spines*, and their nodes are *upper* nodes. All other
   nodes are fully computed within their shard.
4. Spark merges the upper nodes by prefix hash and aggregates subtree totals along the spines.

A hot prefix or a heavily duplicated conversation just spans more shards, each adding one row for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, aliased_columns
from trialmill.llm.batches import bounded, map_columns
from trialmill.llm.trie_shards import KEY_BYTES, SHARD_NODE_SCHEMA, shard_nodes
from trialmill.scale.groups import Groups
from trialmill.scale.staging import stage
from trialmill.scale.windows import RunningSum, GroupAggregate, Windows

# The prefix hash has four lanes, each summing one 32-bit hash per segment, keyed by segment index.
_HASH_LANES = {
    f"lane_{n}": f"shiftright(xxhash64({n}, segment, digests), 32)" for n in range(4)
}
_NODE_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens node".split()
)


@dataclass(frozen=True)
class ShardingConfig:
    """Size limits: at most ``segment_turns`` turns per row and about ``shard_bytes`` per shard.

    These settings bound task memory and do not affect the results.
    """

    segment_turns: int = 256
    shard_bytes: int = 1 << 20


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose *nodes* are distinct turn prefixes, each shared by its *member* conversations.

    nodes: one row per node, with ``conv_id``, the smallest member ID; ``depth``; ``parent_conv_id``,
        null for the root; ``n_convs``, the member count; ``n_children``; ``n_leaves``, the leaf count
        of its subtree; ``saved_tokens``, the subtree sum of each node's last turn size times
        ``n_convs - 1``; and ``node``, the prefix hash.
    ends: the ``conv_ids`` of the conversations that end at each ``node``, in ascending order. Long
        lists are split across multiple rows with non-overlapping ranges.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the comma-separated IDs in ``ends``.

        SHA-256 cannot be computed in parallel, so a node's serialised IDs stream through one task.
        """

        def hash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (row for batch in bounded(batches) for row in batch.to_pylist())
            chunks_by_node = groupby(chunks, key=lambda chunk: chunk["node"])
            digests = (
                {"node": node, "ends_sha256": _compute_digest(group)}
                for node, group in chunks_by_node
            )
            return map(pa.RecordBatch.from_pylist, batched(digests, 10_000))

        ids_csv_expr = "binary(array_join(CAST(conv_ids AS array<string>), ','))"
        chunks_df = self.ends.select(
            "node", *aliased_columns(least="conv_ids[0]", listed=ids_csv_expr)
        )
        sorted_df = chunks_df.repartition("node").sortWithinPartitions("node", "least")
        digests_df = sorted_df.mapInArrow(
            hash_partition, "node binary, ends_sha256 string"
        )
        joined_df = self.nodes.join(digests_df, "node", "left")
        return joined_df.select(
            *_NODE_COLUMNS,
            *aliased_columns(ends_sha256="coalesce(ends_sha256, sha2('', 256))"),
        )


def build_trie(
    turns_df: DataFrame,
    conv_ids_df: DataFrame | None = None,
    size: str = "length(text)",
    sharding: ShardingConfig = ShardingConfig(),
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conv_ids_df`` lists additional conversations; those without turns end at the root. ``size`` is
    a SQL expression over ``role`` and ``text`` for a turn's cost, by default its code point count.

    Turns match on role and full text, with nulls treated as empty strings. They are ordered by turn
    number, nulls first, with ties broken by digest. Duplicate rows count as separate turns. Rows
    with a null ``conv_id`` and extra columns are ignored. If there are no conversations, the trie
    has no nodes, not even a root.
    """
    turns_df = turns_df.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    digest_expr = f"unhex(left(sha2(concat(length(role), ':', role, text), 256), {2 * KEY_BYTES}))"
    turn_columns = aliased_columns(digest=digest_expr, size=f"coalesce(int({size}), 0)")
    hashed_df = stage(turns_df.select("conv_id", "turn", *turn_columns))
    paths_df = _build_segments(hashed_df, sharding.segment_turns)
    if conv_ids_df is not None:
        distinct_ids_df = (
            conv_ids_df.selectExpr("bigint(conv_id) AS conv_id").dropna().distinct()
        )
        empty_convs_df = distinct_ids_df.join(
            hashed_df.select("conv_id").distinct(), "conv_id", "left_anti"
        )
        root_key = _key(["0L"] * len(_HASH_LANES))
        paths_df = paths_df.unionByName(
            assign(
                empty_convs_df,
                path=root_key,
                sizes="array()",
                depth="0L",
                last_node="NULL",
                goes_on="false",
            )
        )
    # Range partitioning samples its input first, so stage the paths to avoid computing them twice.
    sorted_df = (
        stage(paths_df)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    shard_nodes_df = stage(
        map_columns(sorted_df, shard_nodes, SHARD_NODE_SCHEMA, sharding.shard_bytes)
    )
    ends_df = shard_nodes_df.where("size(ends) > 0").selectExpr(
        "node", "ends AS conv_ids"
    )
    return PrefixTrie(_merge_shards(shard_nodes_df), ends_df)


def _compute_digest(chunks: Iterator[dict]) -> str:
    hasher = hashlib.sha256(next(chunks)["listed"])
    for chunk in chunks:
        hasher.update(b"," + chunk["listed"])
    return hasher.hexdigest()


def _key(lanes: list[str]) -> str:
    return f"unhex(md5(concat_ws(',', {', '.join(lanes)})))"


def _build_segments(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Return one row per segment, whose ``path`` is the preceding node's hash plus its turn digests."""

    def split_into_segments(df: DataFrame, windows: Windows) -> DataFrame:
        segments_df = (
            windows.annotate(df, place=RunningSum("1"))
            .groupBy(
                "conv_id", *aliased_columns(segment=f"(place - 1) DIV {segment_turns}")
            )
            .agg(
                *aliased_columns(
                    turns="sort_array(collect_list(struct(place, digest, size)))"
                )
            )
        )
        digests = "unhex(array_join(transform(turns, said -> hex(said.digest)), ''))"
        segments_df = segments_df.select(
            "conv_id", "segment", *aliased_columns(digests=digests, sizes="turns.size")
        )
        sums = {name: RunningSum(sql) for name, sql in _HASH_LANES.items()}
        prefix_key = _key([f"{name} - {sql}" for name, sql in _HASH_LANES.items()])
        return (
            windows.ordered_by("segment")
            .annotate(segments_df, n=GroupAggregate("count(*)"), **sums)
            .select(
                "conv_id",
                *aliased_columns(
                    path=f"concat({prefix_key}, digests)",
                    sizes="sizes",
                    depth=f"segment * {segment_turns}",
                ),
                *aliased_columns(
                    last_node=f"IF(size(sizes) = {segment_turns}, {_key(list(_HASH_LANES))}, NULL)"
                ),
                *aliased_columns(goes_on="segment + 1 < n"),
            )
        )

    return Groups(turns_df, ["conv_id"], ["turn", "digest"], cost=10).with_windows(
        turns_df, split_into_segments
    )


def _merge_shards(shard_nodes_df: DataFrame) -> DataFrame:
    """Merge each upper node's partial aggregates and set ``parent_conv_id`` on its children."""
    partials_df = stage(shard_nodes_df.where("size(spines) > 0").drop("ends"))
    mins = {name: f"min({name})" for name in ("parent", "depth", "size", "conv_id")}
    sums = {
        name: f"sum({name})"
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")
    }
    merged_df = stage(
        partials_df.groupBy("node").agg(
            *aliased_columns(**mins, **sums, owner="min(array_min(spines))")
        )
    )
    branch_counts_df = merged_df.groupBy(*aliased_columns(node="parent")).agg(
        *aliased_columns(n_branches="count(*)")
    )
    upper_df = assign(
        merged_df.join(branch_counts_df, "node", "left"),
        n_children="n_children + coalesce(n_branches, 0)",
        n_leaves="IF(n_children = 0 AND n_branches IS NULL, 1, n_leaves)",
        saved_tokens="saved_tokens + (n_convs - 1) * size",
    )
    parents_df = merged_df.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    upper_totals_df = upper_df.drop("n_leaves", "saved_tokens").join(
        _subtree_sums(partials_df, upper_df), "node"
    )

    # Most nodes may be children of the root, so include the shard in the join key to avoid skew.
    shard_parents_df = (
        partials_df.selectExpr("shard", "node AS parent")
        .distinct()
        .join(parents_df, "parent")
    )
    lower_df = shard_nodes_df.where("size(spines) = 0")
    unresolved_df = lower_df.where("parent_conv_id IS NULL").drop("parent_conv_id")
    return (
        upper_totals_df.join(parents_df, "parent", "left")
        .select(*_NODE_COLUMNS)
        .union(
            unresolved_df.join(shard_parents_df, ["shard", "parent"]).select(
                *_NODE_COLUMNS
            )
        )
        .union(lower_df.where("parent_conv_id IS NOT NULL").select(*_NODE_COLUMNS))
    )


def _subtree_sums(partials_df: DataFrame, upper_df: DataFrame) -> DataFrame:
    """Sum ``n_leaves`` and ``saved_tokens`` over each upper node and its upper descendants.

    Each node is counted on exactly one spine, its ``owner``, which also contains all its ancestors.
    A subtree's total is therefore the sum of the bottom-up running totals of the spines at its root.
    """
    metrics = ("n_leaves", "saved_tokens")
    spine_nodes_df = partials_df.selectExpr(
        "node", "explode(spines) AS spine", "-depth AS height"
    )
    metrics_df = upper_df.selectExpr("node", "owner AS spine", *metrics)

    def add_running_sums(df: DataFrame, windows: Windows) -> DataFrame:
        return windows.annotate(
            df, **{f"_{name}": RunningSum(name) for name in metrics}
        )

    spines = Groups(spine_nodes_df, ["spine"], ["height"], cost=10)
    running_sums_df = spines.with_windows(
        spine_nodes_df.join(metrics_df, ["node", "spine"], "left"), add_running_sums
    )
    return running_sums_df.groupBy("node").agg(
        *aliased_columns(**{name: f"sum(_{name})" for name in metrics})
    )
