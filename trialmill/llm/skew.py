"""Skew-resistant joins and rankings for data in which one key holds a large fraction of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from trialmill.functions.sql import assign, aliased_columns
from trialmill.scale.groups import n_tasks

# Number of 64-bit words in ``bloom_filter``, and therefore the maximum number of rows it broadcasts.
FILTER_WORDS = 1 << 20
# Maximum number of salt buckets whose top rows are merged in one task of ``top_n_per_group``.
FAN_IN = 32


def _n_salt_buckets(rows: DataFrame) -> int:
    return 4 * n_tasks(rows.sparkSession)


def _add_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
    return assign(rows, _salt=f"pmod(xxhash64({salt_expr}), {_n_salt_buckets(rows)})")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_expr: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to ``lookup_df``, which has one row per key.

    Rows are assigned to salt buckets by hashing ``salt_expr``. Each lookup row is replicated only
    to the buckets in which its key occurs, so rare keys add no overhead. ``rows`` is read twice.
    """
    salted_df = _add_salt(rows, salt_expr)
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def bloom_filter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Prefilter ``rows``, without shuffling them, using a Bloom filter of the keys in ``wanted``.

    The filter has a fixed size. There are no false negatives, but the false positive rate rises
    as it fills up, so an exact join must follow. Key types must match on both sides.
    With ``how="left_anti"``, return the rows that would otherwise be dropped.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    word_index_expr = f"({hash_expr} & {FILTER_WORDS - 1})"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom_df = wanted.groupBy(*aliased_columns(_word=word_index_expr)).agg(
        *aliased_columns(_bits=f"bit_or({bitmask_expr})")
    )
    might_contain = expr(
        f"_word = {word_index_expr} AND (_bits | {bitmask_expr}) = _bits"
    )
    return rows.join(broadcast(bloom_df), might_contain, how)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: str, salt_expr: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a zero-based ``rank`` column.

    Rank each group within salt buckets, then merge the buckets' top rows by tree reduction.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)}, _salt ORDER BY {order})"
    )

    def select_top_n_per_bucket(candidates_df: DataFrame) -> DataFrame:
        return assign(candidates_df, rank=rank_expr).where(f"rank <= {limit}")

    ranked_df = select_top_n_per_bucket(_add_salt(rows, salt_expr))
    n_buckets = _n_salt_buckets(rows)
    while n_buckets > 1:
        ranked_df = select_top_n_per_bucket(
            assign(ranked_df, _salt=f"_salt DIV {FAN_IN}")
        )
        n_buckets = math.ceil(n_buckets / FAN_IN)
    return assign(ranked_df, rank="rank - 1").drop("_salt")
