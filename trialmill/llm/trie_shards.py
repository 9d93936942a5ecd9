"""Build a double-array trie from one prefix trie shard's paths and traverse it to produce the nodes.

See ``trialmill.llm.prefix_trie`` for the definitions of paths, segments, spines and upper nodes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from trialmill.llm.double_array import DoubleArrayTrie

# Size in bytes of a turn digest and of a node hash.
KEY_BYTES = 16

SHARD_NODE_SCHEMA = """shard bigint, node binary, parent binary, depth bigint, size bigint, conv_id bigint,
    parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint,
    spines array<bigint>, ends array<bigint>"""


class _TrieTraversal:
    """A traversal of all of a shard's paths through their double-array trie. Nodes are numbered from 0.

    For each step, ``walkers`` holds the path index and ``visits`` the node reached. For each node,
    ``first_steps`` holds the first step that reaches it and ``levels`` its depth within the segment.
    ``parents`` is undefined for nodes at level 0.
    """

    def __init__(self, paths: list[bytes]):
        lengths = np.array([len(path) // KEY_BYTES for path in paths])
        offsets = np.append(0, np.cumsum(lengths))
        buffers = [None, pa.py_buffer(b"".join(paths))]
        self.steps = pa.Array.from_buffers(pa.binary(KEY_BYTES), offsets[-1], buffers)
        turn_ids = self.steps.dictionary_encode().indices.to_numpy().astype(np.int64)
        trie = DoubleArrayTrie(turn_ids, offsets)

        states, self.first_steps, self.visits = np.unique(
            trie.walk(turn_ids, offsets), return_index=True, return_inverse=True
        )
        self.n_nodes = len(states)
        self.parents = np.searchsorted(states, trie.check[states])
        self.walkers = np.repeat(np.arange(len(paths)), lengths)
        self.levels = self.first_steps - offsets[self.walkers[self.first_steps]]
        self.last_visits = self.visits[offsets[1:] - 1]
        level_offsets = np.cumsum(np.bincount(self.levels))[:-1]
        self._below_top = np.split(np.argsort(self.levels), level_offsets)[1:]

    def sum_upwards(self, values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return subtree sums of ``values``. Only nodes in ``mask`` contribute and propagate to their parent."""
        sums = np.where(mask, values, 0)
        for nodes in reversed(self._below_top):
            nodes = nodes[mask[nodes]]
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def hashes(self, last_nodes: list[bytes | None]) -> pa.BinaryArray:
        """Compute each node's hash from its parent's hash and its turn digest.

        The last node of a full segment takes its hash from ``last_nodes``.
        """
        keys = self.steps.take(self.first_steps).to_pylist()
        parents = self.parents.tolist()
        for nodes in self._below_top:
            for node in nodes.tolist():
                hash_input = keys[parents[node]] + keys[node]
                keys[node] = hashlib.blake2b(hash_input, digest_size=KEY_BYTES).digest()
        for node, key in zip(self.last_visits, last_nodes):
            keys[node] = key or keys[node]
        return pa.array(keys, pa.binary())

    def listed(self, values: np.ndarray, nodes: np.ndarray) -> pa.ListArray:
        """Group ``values`` by ``nodes`` into one ascending list per node."""
        offsets = np.append(0, np.cumsum(np.bincount(nodes, minlength=self.n_nodes)))
        return pa.ListArray.from_arrays(offsets, values[np.lexsort((values, nodes))])


def shard_nodes(
    conv_ids: list,
    paths: list,
    sizes: list,
    depths: list,
    last_nodes: list,
    goes_on: list,
) -> list[pa.Array]:
    """Return the ``SHARD_NODE_SCHEMA`` columns for a sorted run of segments.

    An upper node lists the ``spines`` that pass through it. Its child, leaf and saved-token counts
    cover only its complete descendants, and its children have a null ``parent_conv_id``.
    """
    conv_ids, depths, goes_on = map(np.array, (conv_ids, depths, goes_on))
    traversal = _TrieTraversal(paths)
    is_spine = goes_on | (depths > 0)
    is_spine[[0, -1]] = True
    step_conv_ids = conv_ids[traversal.walkers]
    on_spine = is_spine[traversal.walkers]
    is_complete = (
        np.bincount(traversal.visits[on_spine], minlength=traversal.n_nodes) == 0
    )

    min_conv_ids = np.full(traversal.n_nodes, conv_ids.max())
    np.minimum.at(min_conv_ids, traversal.visits, step_conv_ids)
    n_convs = np.bincount(traversal.visits)
    n_children = np.bincount(
        traversal.parents[is_complete], minlength=traversal.n_nodes
    )
    size = np.array(
        [turn_size for segment_sizes in sizes for turn_size in (0, *segment_sizes)]
    )[traversal.first_steps]
    depth = depths[traversal.walkers[traversal.first_steps]] + traversal.levels
    keys = traversal.hashes(last_nodes)
    is_root = traversal.levels == 0
    columns = {
        "shard": np.full(traversal.n_nodes, conv_ids[0]),
        "node": keys,
        "parent": keys.take(pa.array(traversal.parents, mask=is_root)),
        "depth": depth,
        "size": size,
        "conv_id": min_conv_ids,
        "parent_conv_id": pa.array(
            min_conv_ids[traversal.parents],
            mask=is_root | ~is_complete[traversal.parents],
        ),
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": traversal.sum_upwards(n_children == 0, is_complete),
        "saved_tokens": traversal.sum_upwards((n_convs - 1) * size, is_complete),
        "spines": traversal.listed(step_conv_ids[on_spine], traversal.visits[on_spine]),
        "ends": traversal.listed(conv_ids[~goes_on], traversal.last_visits[~goes_on]),
    }
    # Skip the root of a continuation segment, since the preceding segment already emits that node.
    return [
        pa.array(column).filter(~is_root | (depth == 0)) for column in columns.values()
    ]
