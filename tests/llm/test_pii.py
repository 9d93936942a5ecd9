# All addresses, numbers and names in this file are synthetic test data.
import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    add_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows
from trialmill.llm import pii, queries, skew


def extract_digits(text):
    return [int(c) for c in text if c.isdigit()]


def is_luhn_valid(card_number):
    return (
        sum(
            sum(divmod(d << n % 2, 10))
            for n, d in enumerate(extract_digits(card_number)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda x: all(int(part) <= 255 for part in x.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda x: 14 <= len(extract_digits(x)) <= 19 and is_luhn_valid(x),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 10 <= len(extract_digits(x)) <= 15),
}


def reference_entity_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def replace_spans(text, spans):
    offset, parts = 0, []
    for span in spans:
        if span["end"] > offset:
            parts += [text[offset : span["start"]], span["replacement"]]
            offset = span["end"]
    return "".join(parts) + text[offset:]


def test_spans_and_redacted_text_match_reference_rules(spark):
    rng = random.Random(1)
    fragments = [
        *"a@b.co x.y+z@m-1.example.org @ . + - _ 😀 é 7 256 0001 1.2.3.4 10.0.0.256 1.2.3.4.5".split(),
        *[
            "4111111111111111",
            "4111 1111-1111 1112",
            "+1 (555) 010-9999",
            "+30569309025904",
        ],
        *[" ", " ", "\n", "word", "." * 300],
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    docs = add_conflicting_columns(
        make_documents_df(spark, texts), "spans term version hits place"
    )
    for doc_id, row in collect_by_id(pii.sanitise(docs)).items():
        actual = [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] != "term"
        ]
        assert actual == reference_entity_spans(texts[doc_id])
        assert row["text"] == replace_spans(texts[doc_id] or "", row["spans"])


CLINIC_TEXTS = [
    "write to Halvorsen at doc@clinic.example today",
    "ask Halvorsen or Zwyx by DOC@clinic.example",
    "Halvorsen reads doc@clinic.example",
    "today Halvorsen is away",
    *[
        "write to the hallway at noon, ask by mail or call today: it reads as if it is away"
    ]
    * 96,
]


def test_disclosure_is_pmi_divided_by_entity_information_content(spark):
    rows = collect_rows(pii.compute_disclosures(make_documents_df(spark, CLINIC_TEXTS)))
    term_row = next(row for row in rows if row["term"] == "halvorsen")
    assert [
        term_row[column] for column in ("n_entity", "n_term", "n_both", "n_contexts")
    ] == [3, 4, 3, 3]
    assert term_row["disclosure"] == pytest.approx(
        math.log(0.03 / (0.03 * 0.04)) / -math.log(0.03)
    )


def test_disclosing_terms_are_generalised_or_redacted_in_all_documents(spark):
    result = collect_by_id(pii.sanitise(make_documents_df(spark, CLINIC_TEXTS)))
    # hal* is safe because it also matches "hallway", but no other term shares a prefix with "Zwyx".
    assert result[1]["text"] == "ask hal* or [REDACTED] by [EMAIL]"
    assert result[3]["text"] == "today hal* is away"
    assert all(
        result[n]["spans"] == [] and result[n]["text"] == CLINIC_TEXTS[n]
        for n in range(4, 100)
    )


def reference_term_spans(texts, policy):
    """Return the spans of disclosing terms. Assumes ASCII text whose only entities are emails."""

    def generalise(term):
        return term[: min(3, len(term) // 2)] + "*"

    term_matches = [list(re.finditer("[a-z0-9]+", text.lower())) for text in texts]
    doc_freq = Counter(
        form
        for matches in term_matches
        for form in {f for m in matches for f in (m[0], generalise(m[0]))}
    )
    entity_docs = defaultdict(set)
    cooccurrences = defaultdict(set)
    contexts = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for _, start, end in reference_entity_spans(text):
            entity = text[start:end].lower()
            context = tuple(
                m[0]
                for m in term_matches[doc_id]
                if m.start() >= start - policy.window and m.end() <= end + policy.window
            )
            entity_docs[entity].add(doc_id)
            for form in {*context, *map(generalise, context)}:
                cooccurrences[entity, form].add(doc_id)
                contexts[entity, form].add(context)
    disclosing_terms = set()
    for (entity, term), shared_docs in cooccurrences.items():
        information_content = math.log(len(texts) / len(entity_docs[entity]))
        disclosure = (
            information_content + math.log(len(shared_docs) / doc_freq[term])
        ) / information_content
        has_enough_contexts = len(contexts[entity, term]) >= policy.min_contexts
        if len(shared_docs) >= doc_freq[term] or (
            disclosure >= policy.max_disclosure and has_enough_contexts
        ):
            disclosing_terms.add(term)
    return [
        [
            (
                *m.span(),
                (
                    pii.REDACTION_PLACEHOLDER
                    if generalise(m[0]) in disclosing_terms
                    else generalise(m[0])
                ),
            )
            for m in matches
            if m[0] in disclosing_terms
            and not any(
                start <= m.start() < end
                for _, start, end in reference_entity_spans(text)
            )
        ]
        for text, matches in zip(texts, term_matches)
    ]


@pytest.mark.parametrize(
    "filter_words", [skew.FILTER_WORDS, 1], ids=["sparse filter", "full filter"]
)
def test_term_spans_match_reference(spark, monkeypatch, filter_words):
    monkeypatch.setattr(skew, "FILTER_WORDS", filter_words)
    rng = random.Random(3)
    common_words = random_text(1, 300).split()
    names = random_text(2, 12).title().split()
    texts = []
    for _ in range(150):
        person_id = rng.randrange(len(names))
        words = (
            rng.choices(common_words, k=12)
            + [names[person_id]] * (rng.random() < 0.7)
            + [f"p{person_id}@x.example"] * (rng.random() < 0.7)
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    policy = pii.RedactionPolicy(max_disclosure=0.8)
    result = collect_by_id(pii.sanitise(make_documents_df(spark, texts), policy))
    actual = [
        [
            (s["start"], s["end"], s["replacement"])
            for s in result[doc_id]["spans"]
            if s["kind"] == "term"
        ]
        for doc_id in range(len(texts))
    ]
    assert actual == reference_term_spans(texts, policy)
    assert 20 < sum(map(bool, actual)) < 130


def test_long_character_runs_duplicate_rows_and_null_ids(spark):
    texts = [
        "1" * 100_000 + " " + "a" * 100_000,
        "a@b.co " * 3000,
        "é x@y.org",
        "é x@y.org",
        "é",
    ]
    rows = collect_rows(
        pii.sanitise(make_documents_df(spark, texts, doc_id=[0, 1, 2, 2, None]))
    )
    expected = [texts[0], "[EMAIL] " * 3000, "é [EMAIL]", "é [EMAIL]", "é"]
    assert sorted(row["text"] for row in rows) == sorted(expected)


def test_empty_table(spark):
    assert collect_rows(pii.sanitise(make_documents_df(spark, []))) == []


def test_query_lists_and_hashes_spans(spark, data_dir):
    result = collect_by_id(queries.pii_redaction(spark, data_dir / "sf0.001"))
    for doc in read_table_rows(data_dir / "sf0.001", "documents"):
        row, spans = result[doc["doc_id"]], reference_entity_spans(doc["text"])
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row["n_card"] == sum(span[0] == "card" for span in spans)
        assert set(formatted_spans) <= set(row["spans"].split(",")) and bool(
            spans
        ) == bool(row["spans"])
