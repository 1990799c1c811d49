"""Information-theoretic sanitisation (based on Sánchez and Batet, 2016).

Masking an address offers little protection if the same text contains a name found nowhere else.
Each PII value is therefore treated as a protected entity, and corpus statistics measure how much
each term discloses about it:

    disclosure(entity, term) = PMI(entity; term) / IC(entity)

This is the fraction of the entity's information content that the term reveals. It is 0 if the two
are independent, and 1 if the term never occurs without the entity.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    log,
    map_from_entries,
    size,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from panelcast.llm.privacy.patterns import PII_KINDS, Span, normalise_entity, find_pii
from panelcast.llm.support import arrays
from panelcast.llm.support.documents import clean_text, with_text
from panelcast.llm.support.workers import MEGABYTE, map_blocks, map_text_blocks
from panelcast.operators.joins import join_lookup
from panelcast.runtime.scratch import Stage, stage, workspace

GENERALISED, REMOVED = "generalised", "removed"

# A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
_TERM = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_TERM_SEPARATORS = ~arrays.byte_set(
    (string.digits + string.ascii_letters).encode() + bytes(range(128, 256))
)
_TERMS_TYPE = pa.list_(pa.binary())
_MENTIONS_TYPE = pa.struct(
    {"entities": pa.list_(pa.string()), "terms": _TERMS_TYPE, "fragments": _TERMS_TYPE}
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_REDACTION_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "masked": pa.string()})


@dataclass(frozen=True)
class RedactionPolicy:
    """Disclosure thresholds for generalising a term to its class and for removing it.

    A term is associated with an entity if they co-occur, at any distance, in at least `min_texts`
    distinct texts. A value of 1 catches a rare name that is mentioned only once, but also masks the
    other rare words in that text; higher values preserve those words.
    """

    generalise_from: float = 0.8
    remove_from: float = 0.95
    min_texts: int = 1


def with_sensitive_spans(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add `spans` (`kind`, `start`, exclusive `end`, in code points), ordered by kind and start.

    Spans from `find_pii` come first, followed by `generalised` and `removed` spans for every
    occurrence of a term that meets a threshold for any entity in the text. Null, empty and PII-free
    texts have no spans. Every row is counted and returned, including duplicates and rows with a
    null id. Other columns are preserved. Empty input gives empty output.
    """
    row = col("row").withField("spans", col("outcome.spans"))
    return _redact_documents(documents, policy).select(row.alias("row")).select("row.*")


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Replace the spans found by `with_sensitive_spans` with placeholders.

    PII becomes [EMAIL], [IP], [CARD] or [PHONE]. Generalised terms become [NAME], [NUMBER] or
    [WORD], and removed terms become [REDACTED]. `n_chars` is updated when the text changes; all
    other columns are unchanged.
    """
    return with_text(_redact_documents(documents, policy), col("outcome.masked"))


def _redact_documents(documents: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each document as `row` with its redaction `outcome`, joining on text hash, not id."""
    df = documents.select(struct("*").alias("row"), clean_text())
    df = df.withColumn("text_key", xxhash64("text"))
    with workspace(documents.sparkSession, "sanitise") as keep:
        sensitive_terms = stage(_find_sensitive_terms(df, policy, keep), "revealing")

    @arrow_udf(from_arrow_type(_REDACTION_TYPE))
    def redact_batch(texts: pa.Array, terms: pa.Array) -> pa.Array:
        results = [([], None)] * len(texts)
        for row in _find_pii_candidate_rows(texts):
            results[row] = _redact_text(
                texts[row].as_py(), dict(terms[row].as_py() or ()), policy
            )
        return pa.array(results, _REDACTION_TYPE)

    joined = join_lookup(df, sensitive_terms, ["text_key"])
    return joined.select(
        "row", redact_batch.asNondeterministic()("text", "terms").alias("outcome")
    )


def _find_sensitive_terms(
    df: DataFrame, policy: RedactionPolicy, keep: Stage
) -> DataFrame:
    """Return a `terms` map per `text_key`, from sensitive term to its highest disclosure score."""
    doc_count = df.count()
    mentions_col = map_text_blocks(
        df.sparkSession, _extract_mentions, from_arrow_type(_MENTIONS_TYPE)
    )
    mentions = df.select("text_key", mentions_col.alias("found")).select(
        "text_key", "found.*"
    )
    mentions = keep(mentions.where(size("entities") > 0), "mentions")
    entities = keep(_entity_occurrences(mentions, policy, keep), "held-entities")

    # Above this document frequency, a term misses the threshold even if it occurs in every
    # document that contains the entity.
    frequency_limit = col("with_entity") * (doc_count / col("with_entity")) ** (
        1 - policy.generalise_from
    )
    max_documents = entities.agg(F.max(ceil(frequency_limit))).first()[0] or 0
    terms = _term_occurrences(df, mentions, max_documents, keep)
    pairs = join_lookup(terms, entities, ["text_key"], "inner")
    score_upper_bound = _disclosure_score(col("with_entity"), doc_count)
    pairs = keep(pairs.where(score_upper_bound >= policy.generalise_from), "pairs")

    scored = pairs.groupBy("entity", "with_entity", "term", "with_term").agg(
        _disclosure_score(F.sum("copies"), doc_count).alias("disclosure"),
        count("*").alias("texts"),
    )
    supported = scored.where(col("texts") >= policy.min_texts)
    sensitive_pairs = supported.where(col("disclosure") >= policy.generalise_from)
    sensitive_pairs = keep(
        sensitive_pairs.select("entity", "term", "disclosure"), "disclosures"
    )
    sensitive_terms = join_lookup(pairs, sensitive_pairs, ["entity", "term"], "inner")
    entry = struct("term", F.max("disclosure")).alias("entry")
    term_scores = map_from_entries(collect_list("entry")).alias("terms")
    return (
        sensitive_terms.groupBy("text_key", "term")
        .agg(entry)
        .groupBy("text_key")
        .agg(term_scores)
    )


def _disclosure_score(cooccurrences: Column, doc_count: int) -> Column:
    """Compute PMI / IC from the given document counts and the `with_entity` and `with_term` counts."""
    entity_ic = log(doc_count / col("with_entity"))
    return try_divide(entity_ic + log(cooccurrences / col("with_term")), entity_ic)


def _entity_occurrences(
    mentions: DataFrame, policy: RedactionPolicy, keep: Stage
) -> DataFrame:
    """Return (`text_key`, `entity`) pairs with the entity's document frequency as `with_entity`.

    Entities that occur in exactly the same texts have identical disclosure scores, so they share
    one id: a hash of those texts. A long list of addresses is then joined with its terms once,
    rather than once per address.
    """
    occurrences = mentions.select("text_key", explode("entities").alias("value"))
    occurrences = keep(
        occurrences.groupBy("text_key", xxhash64("value").alias("value")).count(),
        "values",
    )
    entities = occurrences.groupBy("value").agg(
        bit_xor("text_key").alias("entity"),
        F.sum("count").alias("with_entity"),
        count("*").alias("texts"),
    )
    entities = keep(entities.where(col("texts") >= policy.min_texts), "entities")
    joined = join_lookup(occurrences, entities, ["value"], "inner")
    return joined.select("text_key", "entity", "with_entity").distinct()


def _term_occurrences(
    df: DataFrame, mentions: DataFrame, max_documents: int, keep: Stage
) -> DataFrame:
    """Return the (`text_key`, `term`) pairs in `mentions` where `with_term <= max_documents`.

    `with_term` is the term's document frequency; `copies` is the number of documents with that text.
    """
    partial_counts = map_blocks(
        df.select("text"),
        _document_frequencies,
        "term binary, count long",
        4 * MEGABYTE,
    )
    partial_counts = partial_counts.union(mentions.select(explode("fragments"), lit(1)))
    terms = partial_counts.groupBy("term").agg(F.sum("count").alias("with_term"))
    terms = keep(terms.where(col("with_term") <= max_documents), "terms")
    occurrences = mentions.select(
        "text_key", explode(concat("terms", "fragments")).alias("term")
    )
    occurrences = join_lookup(occurrences, terms, ["term"], "inner")
    return occurrences.groupBy("text_key", "term", "with_term").agg(
        count("*").alias("copies")
    )


def _find_pii_candidate_rows(texts: pa.Array) -> list[int]:
    """Return the indices of texts containing a digit or `@`, which every PII kind requires."""
    return pc.indices_nonzero(pc.match_substring_regex(texts, "[0-9@]")).to_pylist()


def _find_terms_outside_spans(
    text: str, spans: list[Span]
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of each term in the text not covered by `spans`."""
    pos = 0
    for start, end in sorted([*(span[1:] for span in spans), (len(text), len(text))]):
        yield from map(re.Match.span, _TERM.finditer(text, pos, start))
        pos = max(pos, end)


def _extract_mentions(texts: pa.Array) -> pa.Array:
    """Extract the distinct entities and terms from each text that contains PII.

    `fragments` holds the additional terms left over when a PII span covers only part of a term.
    """
    mentions = [([], [], [])] * len(texts)
    for row in _find_pii_candidate_rows(texts):
        text = texts[row].as_py()
        if not (spans := find_pii(text)):
            continue
        entities = {normalise_entity(text, span) for span in spans}
        terms = set(map(_normalise_term, _TERM.findall(text)))
        non_pii_terms = {
            _normalise_term(text[start:end])
            for start, end in _find_terms_outside_spans(text, spans)
        }
        mentions[row] = sorted(entities), sorted(terms), sorted(non_pii_terms - terms)
    return pa.array(mentions, _MENTIONS_TYPE)


def _document_frequencies(block: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the document frequency of each term within a block."""
    data, offsets = arrays.flat_bytes(block["text"])
    terms, term_offsets = arrays.split_words(
        arrays.lower_ascii(data), offsets, _TERM_SEPARATORS
    )
    encoded = terms.dictionary_encode()
    term_doc_keys = np.sort(
        encoded.indices.to_numpy() * np.int64(len(block))
        + arrays.parent_indices(term_offsets)
    )
    counts = np.bincount(
        term_doc_keys[arrays.differs_from_previous(term_doc_keys)] // len(block)
    )
    return pa.record_batch({"term": encoded.dictionary, "count": counts})


def _normalise_term(term: str) -> bytes:
    return term.encode().lower()


def _redact_text(
    text: str, disclosures: dict[bytes, float], policy: RedactionPolicy
) -> tuple[list, str | None]:
    spans = find_pii(text)
    term_ranges = _find_terms_outside_spans(text, spans) if disclosures else []
    sensitive_spans = [
        Span(REMOVED if disclosure >= policy.remove_from else GENERALISED, start, end)
        for start, end in term_ranges
        if (disclosure := disclosures.get(_normalise_term(text[start:end]))) is not None
    ]
    spans += sorted(sensitive_spans)
    return spans, _mask_spans(text, spans) if spans else None


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders. Overlapping spans share the first span's placeholder."""
    parts, pos = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= pos:
            parts += [text[pos : span.start], _placeholder(text, span)]
        pos = max(pos, span.end)
    return "".join([*parts, text[pos:]])


def _placeholder(text: str, span: Span) -> str:
    if span.kind in PII_KINDS:
        return f"[{span.kind.upper()}]"
    if span.kind == REMOVED:
        return "[REDACTED]"
    first_char = text[span.start]
    return (
        "[NUMBER]"
        if first_char.isdigit()
        else "[NAME]" if first_char.isupper() else "[WORD]"
    )
