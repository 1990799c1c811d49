"""All names, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import queries
from panelcast.llm.privacy.patterns import PII_KINDS, find_pii
from panelcast.llm.privacy.sanitise import (
    RedactionPolicy,
    sanitise,
    with_sensitive_spans,
)
from tests.llm import corpus

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@._+- (é1",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "0007",
    "4111 1111 1111 1111",
    "+44 20 79",
]


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
        luhn = sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_find_pii_matches_reference_patterns(text):
    assert find_pii(text) == reference_spans(text)


def test_find_pii_scans_past_long_character_runs():
    text = f"{'7' * 500_000} {'9' * 9000}.1.1.1 {'x' * 500_000} ada@example.org"
    assert find_pii(text) == [("email", len(text) - 15, len(text))]


def test_terms_are_masked_by_disclosure_score(spark, no_broadcasts):
    # The email address appears in 4 of 400 documents. "Quillfeather" appears only in those, so its
    # disclosure score is 1. "Tarnby" appears in 4 more: 1 - log(2) / log(100) = 0.85.
    # "baker" appears in 40 more: 0.48.
    email_texts = [
        f"Quillfeather, the baker of Tarnby: q@example.org note{n}" for n in range(4)
    ]
    email_texts[0] += f" {'far ' * 30}QUILLFEATHER"
    ip_text = "Unrepeated words beside 10.0.0.1"
    clean_texts = [
        *["the town of Tarnby"] * 4,
        *["a baker far off"] * 40,
        *["the rest of it"] * 349,
    ]
    texts = [*email_texts, ip_text, ip_text, ip_text, *clean_texts]
    masked = dict(
        sanitise(corpus.frame(spark, texts), RedactionPolicy(min_texts=3)).collect()
    )
    assert masked[1] == "[REDACTED], the baker of [NAME]: [EMAIL] note1"
    assert masked[0].endswith(" far [REDACTED]")
    assert masked[4] == "Unrepeated words beside [IP]"
    assert [masked[doc_id] for doc_id in range(7, 400)] == clean_texts


def test_default_policy_redacts_name_with_single_email_cooccurrence(spark):
    texts = ["write to Quillfeather at q@example.org", *["write to us at Tarnby"] * 50]
    masked = dict(sanitise(corpus.frame(spark, texts)).collect())
    assert masked == dict(enumerate(["write to [REDACTED] at [EMAIL]", *texts[1:]]))


@pytest.mark.parametrize("adjacent", [0, 1])
def test_name_is_redacted_regardless_of_distance_from_email(spark, adjacent):
    gaps = [""] * adjacent + ["and so on " * 20] * (4 - adjacent)
    texts = [
        *(f"Quillfeather {gap}q@example.org" for gap in gaps),
        *["and so on"] * 396,
    ]
    masked = dict(sanitise(corpus.frame(spark, texts)).collect())
    assert masked == dict(
        enumerate([*(f"[REDACTED] {gap}[EMAIL]" for gap in gaps), *texts[4:]])
    )


def test_cooccurrence_includes_names_inside_or_concatenated_with_pii(spark):
    email_texts = [
        "Quillfeather: quillfeather@example.org",
        *["to quillfeather@example.org"] * 3,
    ]
    texts = [*email_texts, "Tarnby192.0.2.1", *["to us"] * 395]
    masked = dict(sanitise(corpus.frame(spark, texts)).collect())
    assert (masked[0], masked[4]) == ("[REDACTED]: [EMAIL]", "[REDACTED][IP]")


@pytest.mark.parametrize(
    "policy", [RedactionPolicy(), RedactionPolicy(0.6, 0.75, min_texts=2)]
)
def test_pruned_scoring_with_shared_entities_matches_brute_force(spark, policy):
    rng, texts = random.Random(0), []
    for n in range(300):
        words = [f"w{int(400 ** rng.random())}" for _ in range(30)]
        if n < 60:
            person = rng.randrange(25)
            words = [
                f"name{person}",
                *words,
                f"p{person}@example.org",
                f"192.0.2.{person // 2}",
            ]
        texts.append(" ".join(words))
    texts += texts[:5]
    inverted_index: dict[str, set[int]] = {}
    for doc_id, text in enumerate(texts):
        for word in text.split():
            inverted_index.setdefault(word, set()).add(doc_id)

    def score_disclosure(entity: str, term: str) -> float:
        shared_doc_ids = inverted_index[entity] & inverted_index[term]
        if len({texts[doc_id] for doc_id in shared_doc_ids}) < policy.min_texts:
            return 0
        information_content = math.log(len(texts) / len(inverted_index[entity]))
        return (
            1
            + math.log(len(shared_doc_ids) / len(inverted_index[term]))
            / information_content
        )

    for row in with_sensitive_spans(corpus.frame(spark, texts), policy).collect():
        spans, term_spans = reference_spans(row.text), []
        for term in re.finditer(r"(w|name)[0-9]+", row.text if spans else ""):
            max_score = max(
                score_disclosure(row.text[start:end], term[0])
                for _, start, end in spans
            )
            if max_score >= policy.generalise_from:
                kind = "removed" if max_score >= policy.remove_from else "generalised"
                term_spans.append((kind, *term.span()))
        assert list(map(tuple, row.spans)) == spans + sorted(term_spans)


def test_entity_in_all_documents_has_no_disclosure_and_overlaps_are_masked_once(spark):
    texts = [f"call +4222222222222 now {n}" for n in range(4)]
    masked = sorted(row.text for row in sanitise(corpus.frame(spark, texts)).collect())
    assert masked == [f"call [PHONE] now {n}" for n in range(4)]


def test_sensitive_spans_handle_edge_case_long_and_duplicate_rows(spark):
    contact = "👩 é 192.0.2.1, ada@example.org, +1 (555) 010-0199"
    rows = [
        *enumerate(
            [*corpus.EDGE_CASE_TEXTS, f"{corpus.generate_prose(1, 40_000)} {contact}"]
        )
    ]
    rows += [(99, contact), (99, contact), (None, contact)]
    documents = corpus.with_clashing_columns(
        corpus.frame_from_rows(spark, rows), "terms", "outcome"
    )
    actual = with_sensitive_spans(documents, RedactionPolicy(min_texts=3))
    assert actual.columns == documents.columns
    assert Counter(
        (row.doc_id, *map(tuple, row.spans)) for row in actual.collect()
    ) == Counter((doc_id, *reference_spans(text or "")) for doc_id, text in rows)


def test_personal_data_query_matches_reference_on_sample_corpus(spark, sample_folder):
    result = corpus.collect_by_id(queries.personal_data(spark, sample_folder))
    for doc_id, text in corpus.sample_texts(sample_folder).items():
        spans = reference_spans(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        assert result[doc_id][:6] == (
            doc_id,
            *counts,
            hashlib.sha256(serialised.encode()).hexdigest(),
        )
        assert result[doc_id].spans.startswith(serialised)
