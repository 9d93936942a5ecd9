"""Redaction of personally identifiable information (PII) and of the terms that disclose it.

Regular expressions detect the protected entities: e-mail and IP addresses, card and phone numbers.
Corpus-wide co-occurrence counts then measure how much information a term carries about an entity:

    disclosure(entity, term) = PMI(entity; term) / -log p(entity)

The score is 0 for a term that is independent of the entity, and 1 for one that occurs only with it.
A term that discloses too much is replaced with its generalisation throughout the corpus. If the
generalisation also discloses too much, the term is fully redacted. The criterion comes from
Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from trialmill.functions.sql import (
    assign,
    assign_once,
    literal,
    aliased_columns,
    named_struct,
)
from trialmill.llm.skew import salted_join, bloom_filter
from trialmill.llm.text import let, prefix_scan
from trialmill.scale.staging import stage

REDACTION_PLACEHOLDER = "[REDACTED]"

_TERM = literal(r"[\p{L}\p{M}\p{N}]+")
_TERM_SEPARATOR = literal(r"[^\p{L}\p{M}\p{N}]+")
_DIGITS = "regexp_replace(found, '[^0-9]', '')"
_LUHN = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, n) -> total + if(n > 9, n - 9, n)) % 10 = 0"""
_CHUNK_CHARS = 512


@dataclass(frozen=True)
class EntityType:
    """Detection rules for one type of protected entity.

    Matches of the Java regex ``pattern`` are accepted if ``valid`` is true, and refer to the same
    entity if their ``identity`` is equal; both are SQL expressions over ``found``. ``hint`` is a SQL
    prefilter over ``text`` that skips the search when false, so it must hold for every matching text.
    """

    name: str
    pattern: str
    valid: str = "true"
    identity: str = "lower(found)"
    hint: str = "true"


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="contains(text, '@')",
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        valid="forall(split(found, '[.]'), part -> double(part) <= 255)",
        hint="text RLIKE '[0-9][.][0-9]'",
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        valid=let(
            f"length(digits) >= 14 AND length(digits) <= 19 AND {_LUHN}", digits=_DIGITS
        ),
        identity=_DIGITS,
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        valid=let("length(digits) >= 10 AND length(digits) <= 15", digits=_DIGITS),
        identity=_DIGITS,
        hint="contains(text, '+')",
    ),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Entity types to redact and thresholds for flagging risky terms.

    A term co-occurs with an entity in a document if it lies within ``window`` characters of it. It
    is risky if it occurs in no other document, or if its disclosure reaches ``max_disclosure`` with
    at least ``min_contexts`` distinct contexts, so that duplicated passages do not count as extra
    evidence. ``generalise`` is a SQL expression over ``term``; by default it keeps a short prefix.
    """

    kinds: tuple[EntityType, ...] = ENTITY_TYPES
    window: int = 60
    max_disclosure: float = 0.9
    min_contexts: int = 3
    generalise: str = (
        "concat(substr(term, 1, least(3, shiftright(length(term), 1))), '*')"
    )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return ``doc_id``, ``spans`` and the sanitised ``text`` for every row.

    Each span has a ``start`` and exclusive ``end`` in code points, a ``kind`` (an entity type or
    ``term``) and a ``replacement``. Spans are ordered by start and then by kind, and may overlap.
    Null text is treated as empty, duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    texts = _texts(docs)
    risks = _risks_by_text(texts, stage(find_risky_terms(docs, policy)))
    # Most texts have no risky terms; the Bloom filter lets them skip the join's shuffle.
    candidates, unmatched = (
        bloom_filter(texts, risks, ["version"], how)
        for how in ("left_semi", "left_anti")
    )
    texts = candidates.join(risks, "version", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    all_spans = f"concat({_entity_spans(policy)}, {_term_spans(len(policy.kinds))})"
    spans = let(
        """transform(
            filter(sorted, (span, n) ->
                span.kind != 'term' OR span.end > coalesce(get(reach, n - 1), 0)),
            span -> named_struct(
                'start', span.start, 'end', span.end,
                'kind', span.kind, 'replacement', span.replacement))""",
        sorted=f"sort_array({all_spans})",
        reach=prefix_scan("sorted.end", "greatest({}, {})"),
    )
    annotated = assign_once(texts, spans=spans)
    return annotated.select(
        "doc_id",
        "spans",
        *aliased_columns(text=f"if(size(spans) = 0, text, {_replace_spans()})"),
    )


def compute_disclosures(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Compute the ``disclosure`` of each ``entity`` by each co-occurring ``term`` or generalisation.

    ``n_entity``, ``n_term`` and ``n_both`` are document counts, and ``n_contexts`` counts the distinct
    contexts that contain both. An entity mentioned in every document has no information to disclose
    and is excluded.
    """
    texts = _texts(docs)
    mentions = stage(_extract_mentions(texts, policy))
    entity_counts = mentions.groupBy("entity").agg(
        *aliased_columns(n_entity="count(DISTINCT row_id)")
    )
    pair_counts = stage(
        salted_join(mentions, entity_counts, ["entity"], "row_id")
        .selectExpr("*", f"explode({_with_generalisations('context', policy)}) AS term")
        .groupBy("entity", "n_entity", "term")
        .agg(
            *aliased_columns(
                n_both="count(DISTINCT row_id)", n_contexts="count(DISTINCT context_id)"
            )
        )
    )
    doc_terms = _with_generalisations(
        f"regexp_extract_all(lower(text), {_TERM}, 0)", policy
    )
    terms = bloom_filter(
        texts.selectExpr(f"explode({doc_terms}) AS term"), pair_counts, ["term"]
    )
    term_counts = terms.groupBy("term").agg(*aliased_columns(n_term="count(*)"))
    n_docs = f"double({docs.count()})"
    return assign(
        salted_join(pair_counts, term_counts, ["term"], "entity").where(
            f"n_entity < {n_docs}"
        ),
        disclosure=f"log({n_docs} * n_both / n_entity / n_term) / log({n_docs} / n_entity)",
    )


def find_risky_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each lowercase ``term`` that the policy flags as risky, with its ``replacement``."""
    meets_thresholds = (
        f"disclosure >= {policy.max_disclosure} AND n_contexts >= {policy.min_contexts}"
    )
    risky_pairs = compute_disclosures(docs, policy).where(
        f"n_both >= n_term OR ({meets_thresholds})"
    )
    risky_terms = stage(risky_pairs.select("term").distinct())
    risk_lookup = risky_terms.selectExpr("term AS general", "true AS risky")
    flagged = salted_join(
        assign(risky_terms, general=policy.generalise),
        risk_lookup,
        ["general"],
        "term",
        "left",
    )
    replacement = (
        f"coalesce(if(risky, NULL, general), {literal(REDACTION_PLACEHOLDER)})"
    )
    return flagged.select("term", *aliased_columns(replacement=replacement))


def _risks_by_text(texts: DataFrame, risky_terms: DataFrame) -> DataFrame:
    """Return a term-to-replacement map, ``risks``, for each ``version`` that contains risky terms."""
    raw_terms = f"array_distinct(regexp_extract_all(text, {_TERM}, 0))"
    lower_terms = f"array_distinct(transform({raw_terms}, term -> lower(term)))"
    terms = stage(
        bloom_filter(
            texts.selectExpr("version", f"explode({lower_terms}) AS term"),
            risky_terms,
            ["term"],
        )
    )
    by_version = salted_join(terms, risky_terms, ["term"], "version").groupBy("version")
    return stage(
        by_version.agg(
            *aliased_columns(
                risks="map_from_entries(collect_set(struct(term, replacement)))"
            )
        )
    )


def _texts(docs: DataFrame) -> DataFrame:
    """Select texts with a ``version`` key that distinguishes different texts with null or equal ids."""
    version = "concat_ws(':', doc_id, xxhash64(text))"
    return docs.select(
        "doc_id", *aliased_columns(text="coalesce(text, '')", version=version)
    )


def _extract_mentions(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per entity mention, with the terms in and around it as ``context``."""
    # Read one extra character (or padding space) on each side to detect terms truncated by the window.
    window_text = _slice_chunks(
        f"greatest(span.start - {policy.window}, 0)", f"span.end + {policy.window + 2}"
    )
    context = let(
        "slice(cut, 2, greatest(size(cut) - 2, 0))",
        cut=f"split(lower({window_text}), {_TERM_SEPARATOR})",
    )
    mentions = let(
        f"transform(spans, span -> {named_struct(entity='span.entity', context=context)})",
        pages=_chunk_text("concat(' ', text, ' ')"),
    )
    mentions_or_null = let(
        f"if(size(spans) = 0, NULL, {mentions})", spans=_entity_spans(policy)
    )
    with_row_ids = assign(texts, row_id="monotonically_increasing_id()")
    return assign(
        with_row_ids.selectExpr("row_id", f"inline({mentions_or_null})"),
        context_id="xxhash64(context)",
    )


def _with_generalisations(terms: str, policy: RedactionPolicy) -> str:
    generalisations = f"transform(own, term -> {policy.generalise})"
    return let(f"array_union(own, {generalisations})", own=f"array_distinct({terms})")


def _match_end_offsets(matches: str, pattern: str) -> str:
    """Build SQL for the end offset of each of the pattern's ``matches`` in the text."""
    offset_deltas = (
        f"transform({matches}, (match, n) -> length(gaps[n]) + length(match))"
    )
    return let(prefix_scan(offset_deltas), gaps=f"split(text, {pattern})")


def _entity_spans(policy: RedactionPolicy) -> str:
    def build_spans(priority: int, entity_type: EntityType) -> str:
        pattern = literal(entity_type.pattern)
        name = literal(entity_type.name)
        span = named_struct(
            start="ends[n] - length(found)",
            turn=str(priority),
            end="ends[n]",
            kind=name,
            replacement=literal(f"[{entity_type.name.upper()}]"),
            entity=f"concat({name}, ':', {entity_type.identity})",
        )
        valid_spans = let(
            f"array_compact(transform(matches, (found, n) -> if({entity_type.valid}, {span}, NULL)))",
            ends=_match_end_offsets("matches", pattern),
        )
        return let(
            f"if(size(matches) = 0, array(), {valid_spans})",
            matches=f"if({entity_type.hint}, regexp_extract_all(text, {pattern}, 0), array())",
        )

    return f"concat({', '.join(build_spans(i, entity_type) for i, entity_type in enumerate(policy.kinds))})"


def _term_spans(priority: int) -> str:
    span = named_struct(
        start="ends[place] - length(term)",
        turn=str(priority),
        end="ends[place]",
        kind="'term'",
        replacement="risks[lower(term)]",
        entity="string(NULL)",
    )
    spans = let(
        f"filter(transform(terms, (term, place) -> {span}), span -> span.replacement IS NOT NULL)",
        terms=f"regexp_extract_all(text, {_TERM}, 0)",
        ends=_match_end_offsets("terms", _TERM),
    )
    return f"if(risks IS NULL, array(), {spans})"


def _replace_spans() -> str:
    """Build SQL that replaces ``spans`` in the text, skipping any fully covered by earlier spans."""
    segment = let(
        f"""concat(
            if(span.start > done, {_slice_chunks("done", "span.start")}, ''),
            if(span.end > done, span.replacement, ''))""",
        done="coalesce(get(reach, n - 1), 0)",
    )
    suffix = _slice_chunks("array_max(reach)", "length(text)")
    return let(
        f"concat(array_join(transform(spans, (span, n) -> {segment}), ''), {suffix})",
        pages=_chunk_text("text"),
        reach=prefix_scan("spans.end", "greatest({}, {})"),
    )


def _chunk_text(text: str) -> str:
    """Build SQL that splits text into fixed-size chunks, so Spark need not scan it all per offset."""
    return f"regexp_extract_all({text}, '(?s).{{1,{_CHUNK_CHARS}}}', 0)"


def _slice_chunks(start: str, end: str) -> str:
    """Build SQL for the substring ``[start, end)`` of the chunked text in ``pages``."""
    first_chunk = f"int(({start}) DIV {_CHUNK_CHARS})"
    length = f"(({end}) - ({start}))"
    chunks = f"slice(pages, {first_chunk} + 1, int({length} DIV {_CHUNK_CHARS}) + 2)"
    return f"substr(array_join({chunks}, ''), ({start}) % {_CHUNK_CHARS} + 1, {length})"
