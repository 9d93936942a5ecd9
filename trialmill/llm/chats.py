"""Deduplicate logged conversations by prefix and render them for training.

A chat service that logs every request stores a growing snapshot of the conversation for each turn.
A rolling hash identifies every prefix of every conversation. A conversation whose full hash matches
a proper prefix of another is such a snapshot, and is dropped with an anti-join.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``. Other columns and rows with a null
``conv_id`` are ignored. Null text is treated as empty and a null role as ``unknown``. Turns are
ordered by turn number, nulls last, with ties broken by digest. Duplicate rows count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from trialmill.functions.sql import (
    assign,
    assign_once,
    is_in,
    literal,
    aliased_columns,
    named_struct,
)
from trialmill.llm.text import let, prefix_scan
from trialmill.scale.groups import Groups
from trialmill.scale.staging import stage
from trialmill.scale.windows import RunningSum, GroupAggregate, Windows

_MAX_LONG = (1 << 63) - 1
# A prefix hash is four running sums of 32-bit turn hashes, each keyed by the turn's position.
_HASH_LANES = {
    f"lane_{lane}": f"shiftright(xxhash64({lane}, n_turns, digest), 32)"
    for lane in range(4)
}


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the roles to train on.

    Roles and texts are escaped to prevent turn injection: any of the ``markers`` gets a backslash
    after its first character, and ``after_role`` within a role is replaced with a space.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def escaped(self, text: str) -> str:
        for marker in self.markers:
            escaped_marker = marker[:1] + "\\" + marker[1:]
            text = f"replace({text}, {literal(marker)}, {literal(escaped_marker)})"
        return text


def render_maximal(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render the conversations that ``maximal_conversations`` retains.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``: the start and end
    code point offsets of each trained turn, including its closing marker. Unless ``turns_per_part``
    is set, each conversation is one row with part 0, however long. Empty input returns no rows.
    """
    turns, groups = _prepare_turns(turns)
    escaped_role = template.escaped(
        f"replace(role, {literal(template.after_role)}, ' ')"
    )
    turn_struct = named_struct(
        place="place", role=escaped_role, text=template.escaped("text")
    )
    part_expr = f"(place - 1) DIV {turns_per_part}" if turns_per_part else "0L"

    def collect_turns(df: DataFrame, windows: Windows) -> DataFrame:
        numbered = windows.annotate(df, place=RunningSum("1"))
        parts = numbered.groupBy("conv_id", *aliased_columns(part=part_expr))
        return parts.agg(
            *aliased_columns(turns=f"sort_array(collect_list({turn_struct}))")
        )

    maximal_turns = groups.join(
        turns, _find_maximal(turns, groups).select("conv_id"), "left_semi"
    )
    turn_body = f"concat(said.text, {literal(template.after_text)})"
    turn_header = f"concat({literal(template.before_role)}, said.role, {literal(template.after_role)})"
    parts = assign_once(
        groups.in_order(maximal_turns, collect_turns),
        pieces=f"transform(turns, said -> concat({turn_header}, {turn_body}))",
    )
    span = named_struct(start=f"ends[n] - length({turn_body})", end="ends[n]")
    is_trained_role = is_in("said.role", template.trained_roles)
    spans = let(
        f"array_compact(transform(turns, (said, n) -> if({is_trained_role}, {span}, NULL)))",
        ends=prefix_scan("transform(pieces, piece -> length(piece))"),
    )
    output_columns = aliased_columns(
        n_turns="size(turns)", text="array_join(pieces, '')", trained_spans=spans
    )
    return parts.select("conv_id", "part", *output_columns)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for conversations that no other one extends.

    Conversations are compared by role, text and turn order, ignoring the turn numbers themselves.
    Among duplicates, the one with the smallest id is kept.
    """
    return _find_maximal(*_prepare_turns(turns))


def _prepare_turns(turns: DataFrame) -> tuple[DataFrame, Groups]:
    filled = turns.where("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        f"coalesce(turn, {_MAX_LONG}) AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    prepared = assign(filled, digest="sha2(concat(length(role), ':', role, text), 256)")
    return prepared, Groups(prepared, ["conv_id"], ["turn", "digest"], cost=10)


def _find_maximal(turns: DataFrame, groups: Groups) -> DataFrame:
    def hash_prefixes(df: DataFrame, windows: Windows) -> DataFrame:
        numbered = windows.annotate(
            df, n_turns=RunningSum("1"), length=GroupAggregate("count(*)")
        )
        hashed = windows.annotate(
            numbered, **{name: RunningSum(sql) for name, sql in _HASH_LANES.items()}
        )
        return hashed.select(
            "conv_id",
            "n_turns",
            *_HASH_LANES,
            *aliased_columns(whole="n_turns = length"),
        )

    prefixes = stage(
        groups.in_order(turns.select("conv_id", "turn", "digest"), hash_prefixes)
    )
    join_keys = ["n_turns", *_HASH_LANES]
    # Deduplicate both sides by hash before joining, as a common prefix can have millions of rows.
    proper_prefixes = prefixes.where("NOT whole").select(*join_keys).distinct()
    conversations_by_hash = prefixes.where("whole").groupBy(*join_keys)
    deduplicated = conversations_by_hash.agg(
        *aliased_columns(conv_id="min(conv_id)", n_copies="count(*)")
    )
    return deduplicated.join(proper_prefixes, join_keys, "left_anti").select(
        "conv_id", "n_turns", "n_copies"
    )
