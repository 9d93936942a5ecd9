"""Near-duplicate detection using banded min-max signatures, verified on full shingle sets.

Documents that share a band fall into the same *bucket*. Enumerating a bucket's pairs is quadratic in
its size, so the following steps build groups without doing so or missing any match within a bucket:

1. Compare each bucket member with the bucket's representative (its smallest id). This resolves most
   buckets into a single group, regardless of size. Identical shingle sets always share a group.
2. In unresolved buckets, a member can only have another match if enough of its shingles occur in
   other groups. This exact bound prunes documents that merely share a passage.
3. Apply prefix filtering: two remaining *candidates* can only match if they share one of their rarest
   shingles (Bayardo et al., "Scaling up all pairs similarity search", 2007). These shingles connect
   candidates into logical *partitions*, identified by the ``area`` column.
4. Compare each candidate with the shortest in its partition, and prune it if no text in the
   partition can be similar enough. This resolves texts generated from the same template.
5. Split large, sparse partitions, where each candidate shares rare shingles with only a few others,
   into the posting lists of those shingles.
6. Compare partitions that still contain multiple groups in tiles of bounded size, each of which
   returns a spanning forest.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trialmill.functions import bits
from trialmill.functions.sql import assign, identifier, aliased_columns
from trialmill.llm.batches import map_columns, map_rows
from trialmill.llm.components import connected_components
from trialmill.llm.shingles import (
    MinMaxHasher,
    SimilarityConfig,
    near_duplicate_matrix,
    are_near_duplicates,
    shingle_set,
)
from trialmill.llm.skew import salted_join, bloom_filter
from trialmill.scale.groups import spread
from trialmill.scale.staging import stage, workspace

# Approximate number of shingles per tile side, including a fixed overhead per document.
TILE_SHINGLES = 200_000
_DOCUMENT_COST = 200
# Consider splitting a partition once each text would be replicated to more tiles than this.
_MAX_TILES_PER_TEXT = 2

_EDGE_SCHEMA = "doc_id bigint, other_id bigint"
_SALT = "int(xxhash64(doc_id) & 63)"


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Text is tokenised on ASCII whitespace, with A to Z lowercased. ``component_id`` is the smallest
    id in the connected component, and the document with that id is kept. Null or blank texts have no
    shingles and never match, and neither do rows with a null id match. Rows that share an id must be
    exact duplicates, and are preserved. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
    with workspace() as keep:
        labelled = keep(_find_components(texts, similarity, tile_shingles))
    return assign(labelled, kept="doc_id <=> component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document with the smallest id in each group, with all its columns.

    Rows that share an id are deduplicated. Rows with a null id are all retained.
    """
    labelled = near_duplicates(docs, similarity).where("doc_id IS NOT NULL")
    affected_ids = stage(
        labelled.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    # Pack the input columns into a struct to avoid name collisions with helper columns.
    row_struct = f"struct({', '.join(map(identifier, docs.columns))})"
    packed = docs.select(*aliased_columns(doc_id="bigint(doc_id)", whole=row_struct))
    retained = packed.join(affected_ids, "doc_id", "left_anti")
    if not (repeated_ids := affected_ids.where("kept")).isEmpty():
        deduplicated = bloom_filter(packed, repeated_ids, ["doc_id"]).dropDuplicates(
            ["doc_id"]
        )
        retained = retained.union(
            deduplicated.join(repeated_ids, "doc_id", "left_semi")
        )
    return retained.select("whole.*")


def _find_components(
    texts: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    hasher = MinMaxHasher(similarity)
    signatures = stage(
        map_rows(
            texts,
            lambda doc_id, text: (doc_id, *hasher.describe(text)),
            "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, "
            "sketch array<bigint>",
        )
    )
    # Also bucket by digest so exact duplicates match even if texts quoting them represent every band.
    buckets = signatures.where("doc_id IS NOT NULL").selectExpr(
        "doc_id", "explode(array_append(bands, xxhash64(digest))) AS bucket"
    )
    shared = stage(_find_shared_keys(buckets, "bucket", "doc_id"))
    members = stage(
        _join_shared_keys(bloom_filter(buckets, shared, ["bucket"]), shared, "bucket")
    )
    member_texts = stage(
        bloom_filter(texts, members, ["doc_id"])
        .join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
    )

    groups = connected_components(
        _link_to_bucket_representatives(members, signatures, member_texts, similarity)
    )
    labelled = stage(
        _join_component_labels(members.drop("first_id"), groups, "group_id")
    )
    unresolved = stage(
        _join_shared_keys(
            labelled, _find_shared_keys(labelled, "bucket", "group_id"), "bucket"
        )
    )
    candidates = stage(
        _find_candidates(unresolved, signatures, member_texts, hasher, similarity)
    )
    if not candidates.isEmpty():
        partitioned = stage(
            _regroup_by_shortest(stage(_assign_partitions(candidates)), similarity)
        )
        merge_edges = partitioned.where("former_id != group_id").select(
            "former_id", "group_id"
        )
        partitioned = _split_sparse_partitions(
            partitioned, candidates, similarity, tile_shingles
        )
        new_edges = stage(
            _links_in_tiles(partitioned, similarity, tile_shingles).union(merge_edges)
        )
        if not new_edges.isEmpty():
            groups = connected_components(groups.union(new_edges))
    return _join_component_labels(
        signatures.select("doc_id", "n_shingles"), groups, "component_id"
    )


def _find_shared_keys(
    rows: DataFrame, key: str, owner: str, **figures: str
) -> DataFrame:
    """Return keys with multiple distinct ``owner`` values, with the smallest as ``first_id``.

    ``figures`` defines additional aggregates. Documents are salted by id, and each key gets one row
    per ``salt`` value among its documents.
    """
    key_stats = rows.groupBy(key).agg(
        *aliased_columns(first_id=f"min({owner})", last_id=f"max({owner})"),
        *aliased_columns(salts=f"bit_or(shiftleft(1L, {_SALT}))", **figures),
    )
    salts = f"explode_outer({bits.members('salts')}) AS salt"
    return key_stats.where("first_id < last_id").selectExpr(
        key, "first_id", *figures, salts
    )


def _join_shared_keys(rows: DataFrame, shared: DataFrame, key: str) -> DataFrame:
    return assign(rows, salt=_SALT).join(shared, [key, "salt"]).drop("salt")


def _join_component_labels(
    rows: DataFrame, components: DataFrame, name: str
) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", name), "doc_id", "left")
    return assign(joined, **{name: f"coalesce({name}, doc_id)"})


def _link_to_bucket_representatives(
    members: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return verified edges from the members of each bucket to its representative.

    Pairs are pruned by size and sketch before the two texts are joined.
    """
    sketches = signatures.select("doc_id", "n_shingles", "sketch").distinct()
    representatives = sketches.join(texts, "doc_id").toDF(
        "first_id", "n_first", "first_sketch", "first_text"
    )
    pairs = members.where("doc_id != first_id").select("doc_id", "first_id").distinct()
    min_size = "least(n_shingles, n_first)"
    max_size = "greatest(n_shingles, n_first)"
    hamming_distance = """aggregate(
        zip_with(sketch, first_sketch, (a, b) -> bit_count(a ^ b)), 0, (total, n) -> total + n)"""
    filtered_pairs = (
        salted_join(
            stage(pairs.join(sketches, "doc_id")),
            representatives,
            ["first_id"],
            "doc_id",
        )
        .where(f"100 * {min_size} >= {similarity.percent} * {max_size}")
        .where(f"{hamming_distance} <= {similarity.max_differing_bits()}")
    )
    text_pairs = spread(filtered_pairs, "doc_id").join(texts, "doc_id")

    def verify_pairs(*columns: list) -> zip:
        return zip(
            *(
                (a, b)
                for a, b, x, y in zip(*columns)
                if are_near_duplicates(x, y, similarity)
            )
        )

    return map_columns(
        text_pairs.select("doc_id", "first_id", "text", "first_text"),
        verify_pairs,
        _EDGE_SCHEMA,
    )


def _find_candidates(
    unresolved: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    hasher: MinMaxHasher,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the members of unresolved buckets that could match a document in another group.

    There is one row per distinct shingle set. ``n_shared`` counts its shingles that occur in other
    groups. ``rarest`` is its prefix: any match must share at least one of these shingles.
    """
    distinct_docs = (
        unresolved.groupBy("doc_id")
        .agg(*aliased_columns(group_id="min(group_id)"))
        .join(signatures, "doc_id")
        .groupBy("group_id", "digest")
        .agg(*aliased_columns(doc_id="min(doc_id)"))
    )
    hashed = map_rows(
        distinct_docs.join(texts, "doc_id").select("doc_id", "group_id", "text"),
        lambda *row: (*row, hasher.hashes(row[-1]).view(np.int64)),
        "doc_id bigint, group_id bigint, text binary, hashes array<bigint>",
    )
    hashed = stage(assign(hashed, n_shingles="bigint(size(hashes))"))
    shingles = hashed.selectExpr("doc_id", "group_id", "explode(hashes) AS shingle")
    counts = _find_shared_keys(shingles, "shingle", "group_id", n_sets="count(*)")
    shared = (
        _join_shared_keys(shingles, counts, "shingle")
        .groupBy("doc_id")
        .agg(
            *aliased_columns(
                n_shared="count(*)", shared="collect_list(struct(n_sets, shingle))"
            )
        )
    )
    min_overlap = f"({similarity.percent} * n_shingles + 99) DIV 100"
    candidates = (
        hashed.drop("hashes").join(shared, "doc_id").where(f"n_shared >= {min_overlap}")
    )
    prefix = f"slice(sort_array(shared).shingle, 1, int(n_shared - {min_overlap} + 1))"
    return assign(candidates, rarest=prefix).drop("shared")


def _assign_partitions(candidates: DataFrame) -> DataFrame:
    """Add the partition id ``area``. Matching sets have their rarest common shingle in both prefixes."""
    postings = candidates.selectExpr("doc_id", "explode(rarest) AS shingle")
    neighbours = _join_shared_keys(
        postings, _find_shared_keys(postings, "shingle", "doc_id"), "shingle"
    )
    partitions = connected_components(neighbours.select("doc_id", "first_id"))
    return _join_component_labels(candidates.drop("rarest"), partitions, "area")


def _regroup_by_shortest(placed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return candidates that could match within their partition, with their old group as ``former_id``.

    Candidates that match the partition's shortest text are reassigned to its ``group_id``.
    """
    min_aggs = aliased_columns(
        doc_id="min(struct(n_shingles, doc_id)).doc_id",
        least_own="min(n_shingles - n_shared)",
    )
    partitions = (
        placed.groupBy("area")
        .agg(*min_aggs)
        .drop("area")
        .join(placed, "doc_id")
        .selectExpr(
            "area",
            "least_own",
            "n_shingles AS least",
            "group_id AS shortest_id",
            "text AS shortest",
        )
    )
    # The other text adds to the union at least its group-exclusive shingles, and any beyond n_shared.
    min_union_size = "n_shingles + greatest(least_own, least - n_shared)"
    candidates = salted_join(placed, partitions, ["area"], "doc_id").where(
        f"100 * n_shared >= {similarity.percent} * ({min_union_size})"
    )

    def reassign_group(
        shortest_id: int, shortest_text: bytes, group_id: int, text: bytes, *rest
    ) -> tuple:
        should_merge = group_id == shortest_id or are_near_duplicates(
            text, shortest_text, similarity
        )
        return shortest_id if should_merge else group_id, group_id, text, *rest

    columns = (
        "shortest_id",
        "shortest",
        "group_id",
        "text",
        "doc_id",
        "area",
        "n_shingles",
    )
    return map_rows(
        candidates.select(*columns),
        reassign_group,
        "group_id bigint, former_id bigint, text binary, doc_id bigint, area bigint, "
        "n_shingles bigint",
    )


def _split_sparse_partitions(
    placed: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Split a partition into one per rare shingle wherever that reduces comparison work.

    Two matching candidates both have their rarest common shingle in their prefix (``rarest``). In the
    smaller set it falls within a shorter prefix, since matching a set at least as large requires more
    overlap (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). A shingle
    in no candidate's shorter prefix, such as template boilerplate, therefore needs no partition.
    """
    expensive = stage(
        _plan_tile_layouts(placed, tile_shingles).where(
            f"work > {_MAX_TILES_PER_TEXT} * cost"
        )
    )
    if expensive.isEmpty():
        return placed
    members = salted_join(
        placed.drop("text"), expensive.select("area"), ["area"], "doc_id"
    ).join(candidates.select("doc_id", "n_shared", "rarest"), "doc_id")
    shingles = "posexplode(rarest) AS (place, area)"
    postings = stage(
        members.selectExpr("* EXCEPT (area, rarest)", "area AS whole", shingles)
    )
    in_short_prefix = f"{100 + similarity.percent} * (n_shared - place) >= {2 * similarity.percent} * n_shingles"
    # Shingles from one phrase have identical posting lists; deduplicate to avoid repeat comparisons.
    posting_lists = stage(
        postings.groupBy("whole", "area")
        .agg(
            *aliased_columns(
                soon=f"any({in_short_prefix})",
                members="struct(count(*), bit_xor(xxhash64(doc_id)))",
            )
        )
        .where("soon")
        .groupBy("whole", "members")
        .agg(*aliased_columns(area="min(area)"))
        .join(_plan_tile_layouts(postings, tile_shingles), "area")
    )
    split_costs = posting_lists.groupBy(*aliased_columns(area="whole")).agg(
        *aliased_columns(split_work="sum(work)")
    )
    cheaper_if_split = expensive.join(split_costs, "area", "left").where(
        "coalesce(split_work, 0) < work"
    )
    split_ids = stage(cheaper_if_split.select("area"))
    new_ids = salted_join(
        posting_lists.where("work > 0"), split_ids.toDF("whole"), ["whole"], "area"
    ).select("area")
    assignments = salted_join(
        postings.select("doc_id", "area"), new_ids, ["area"], "doc_id"
    )
    unsplit = salted_join(placed, split_ids, ["area"], "doc_id", "left_anti")
    return stage(unsplit.unionByName(assignments.join(placed.drop("area"), "doc_id")))


def _plan_tile_layouts(placed: DataFrame, tile_shingles: int) -> DataFrame:
    """Plan each partition's blocks: ``n_large`` for its ``largest`` group, ``n_small`` for the rest.

    ``cost`` is the total size of its texts and ``work`` the total size of its tiles, both in blocks.
    """
    group_sizes = placed.groupBy("area", "group_id").agg(
        *aliased_columns(size=f"sum(n_shingles + {_DOCUMENT_COST}) / {tile_shingles}")
    )
    layouts = group_sizes.groupBy("area").agg(
        *aliased_columns(
            largest="max(struct(size, group_id)).group_id",
            n_large="ceil(max(size))",
            n_small="if(count(*) = 1, 0, greatest(ceil(sum(size) - max(size)), 1))",
            cost="sum(size)",
            small_cost="sum(size) - max(size)",
        )
    )
    return assign(layouts, work="cost * n_small + small_cost * n_large").drop(
        "small_cost"
    )


def _links_in_tiles(
    placed: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return edges between the candidate groups in each partition.

    A partition's candidates are hashed into blocks, and a tile is a pair of blocks. The largest
    group gets dedicated blocks, which do not need to be compared with each other.
    """
    layouts = _plan_tile_layouts(placed, tile_shingles)
    with_blocks = assign(
        salted_join(placed, layouts.where("n_small > 0"), ["area"], "doc_id"),
        block="""if(group_id = largest,
            n_small + pmod(xxhash64(doc_id), n_large), pmod(xxhash64(doc_id), n_small))""",
    )
    paired_blocks = "sequence(0L, n_small - 1 + if(group_id = largest, 0, n_large))"
    tiles = with_blocks.selectExpr(
        "*", f"explode({paired_blocks}) AS partner"
    ).selectExpr(
        "area",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "group_id",
        "text",
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        endpoints = _tile_spanning_edges(tile.sort_by("block").to_pylist(), similarity)
        return pa.table(
            [pa.array(ids, pa.int64()) for ids in endpoints], ["doc_id", "other_id"]
        )

    tile_keys = ["area", "low", "high"]
    return (
        spread(tiles, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(find_tile_edges, _EDGE_SCHEMA)
    )


def _tile_spanning_edges(
    rows: list[dict], similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source and destination ids of a spanning forest over the tile's matching groups."""
    blocks = [list(block) for _, block in groupby(rows, key=lambda row: row["block"])]
    shingle_sets = [
        [shingle_set(row["text"], similarity.width) for row in block]
        for block in blocks
    ]
    group_ids, group_indices = np.unique(
        [row["group_id"] for row in rows], return_inverse=True
    )
    right_indices = group_indices[-len(blocks[-1]) :]
    roots = np.arange(len(group_ids))
    for index, matches in zip(
        group_indices,
        near_duplicate_matrix(shingle_sets[0], shingle_sets[-1], similarity),
    ):
        matched_roots = np.append(roots[right_indices[matches]], roots[index])
        if matched_roots.min() < matched_roots.max():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    is_merged = roots != np.arange(len(group_ids))
    return group_ids[is_merged], group_ids[roots[is_merged]]
