"""Redaction of PII and of the correlated terms that could disclose it.

A term t reveals ``PMI(c; t) = log p(c, t) / (p(c) p(t))`` about a protected entity c, whose total information content
is ``IC(c) = -log p(c)``. See Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization", 2016. Probabilities are estimated from document frequencies in the corpus itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onefold.llm.arrays import list_array, run_start_mask, bounds_to_segment_ids
from onefold.llm.identifiers import (
    IDENTIFIER_DETECTORS,
    Detector,
    Span,
    normalize_entity,
    find_entities,
    build_named_entity_detector,
)
from onefold.llm.rows import text_digest, unwrap_rows, wrap_rows
from onefold.llm.scratch import ScratchSpace
from onefold.llm.tasks import Columns, annotate, map_texts, text_bytes
from onefold.llm.words import ALPHANUMERIC, WORD_PATTERN, TokenizedTexts
from onefold.operators.joins import lookup_join

STEM_LENGTH = 3
STEM_MARKER = "*"
REDACTED_TEXT = "[REDACTED]"
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
ENTITY_TERMS_SCHEMA = "text string, entities array<string>, terms array<string>"
COUNTING_BATCH_BYTES = 6 << 20
LIST_COHORT_THRESHOLD = 16
ROUNDING_TOLERANCE = 1e-9
COHORT_COLUMNS = ["cohort", "entity_docs", "host", "pool", "is_pool"]


def sanitize(
    docs: DataFrame,
    *,
    protected: Iterable[str] = (),
    strictness: float = 1.1,
    least_texts: int = 1,
) -> DataFrame:
    """Add the sensitive ``spans`` found in each full ``text``, and ``sanitized_text`` with those spans redacted.

    Protected entities are all email addresses, IP addresses, card numbers and phone numbers, plus the words or
    phrases in ``protected``. Each is replaced by a placeholder for its kind, such as ``[EMAIL]``. In a document that
    mentions an entity, a term discloses it if their PMI is at least ``IC / strictness`` and they co-occur in at least
    ``least_texts`` distinct texts. A strictness of 1 only flags terms that never occur without the entity. By default
    this includes terms unique to one text, since searching for them would re-identify the entity. A disclosing term is
    generalised to its stem, such as ``Oko*``, or fully redacted if it is no longer than the stem or the stem also
    discloses the entity. Documents with no entities pass through unchanged and are not shuffled.

    Spans have a ``kind``, ``start`` and ``end`` in code points, and are sorted by start. Identifier spans may overlap.
    A null text stays null and has no spans. Duplicate rows are all counted and each gets a result. Other columns are
    preserved unless they collide with an output column.
    Empty input returns no rows. Long texts are not split and must fit in a task's memory.
    """
    if strictness < 1:
        raise ValueError("strictness must be at least 1")
    detectors = (*IDENTIFIER_DETECTORS, build_named_entity_detector(protected))
    criterion = _DisclosureCriterion(docs.count(), strictness, least_texts)
    disclosing = _find_disclosing_terms(docs.select(text_bytes()), detectors, criterion)
    rows = annotate(
        wrap_rows(docs, text=F.col("text")),
        lambda texts: (
            (bool(find_entities(_decode_text(text), detectors)),) for text in texts
        ),
        "exposed boolean",
    )
    # Force a sort-merge join: a broadcast would run both Python steps in one task, leaving two workers alive per core.
    pii_rows = lookup_join(
        rows.filter("exposed").select("row", text_digest()),
        disclosing.hint("merge"),
        ["digest"],
        "left",
    )
    sanitized = annotate(
        pii_rows.select("row", "row.text", "terms"),
        partial(map, partial(_redact_text, detectors)),
        f"spans {SPANS_TYPE}, sanitized_text string",
        F.col("terms"),
    )
    unchanged = rows.filter("NOT exposed").select(
        "row", F.array().cast(SPANS_TYPE), "text"
    )
    return unwrap_rows(
        sanitized.select("row", "spans", "sanitized_text").union(unchanged),
        "spans",
        "sanitized_text",
    )


def replace_personal_data(docs: DataFrame, **options: object) -> DataFrame:
    """Replace ``text`` with its redacted form from :func:`sanitize`, preserving all rows and columns."""
    rows = sanitize(wrap_rows(docs, text=F.col("text")), **options)
    return unwrap_rows(
        rows.select(
            F.col("row").withField("text", F.col("sanitized_text")).alias("row")
        )
    )


@dataclass(frozen=True)
class _DisclosureCriterion:
    """PMI threshold for whether a term discloses an entity. Reads the term's document frequency from ``term_docs``."""

    documents: int
    strictness: float
    least_texts: int

    def holds(self, joint_docs: Column, entity_docs: str = "entity_docs") -> Column:
        information_content = F.ln(self.documents / F.col(entity_docs))
        pmi = F.ln(joint_docs / F.col("term_docs")) + information_content
        return (pmi > ROUNDING_TOLERANCE) & (
            pmi >= information_content / self.strictness - ROUNDING_TOLERANCE
        )

    def is_within_reach(self, entity_docs: str) -> Column:
        """Return false for terms too frequent to disclose this entity or a rarer one, even if they always co-occur."""
        margin = F.ln(self.documents / F.col(entity_docs)) * (1 - 1 / self.strictness)
        return (
            F.ln(F.col("term_docs") / F.col(entity_docs))
            <= margin + 2 * ROUNDING_TOLERANCE
        )


def _find_disclosing_terms(
    texts: DataFrame, detectors: Sequence[Detector], criterion: _DisclosureCriterion
) -> DataFrame:
    """Return the ``digest`` and disclosing ``terms`` (words and stems) of each text that has any."""
    with ScratchSpace(texts.sparkSession) as scratch:
        extracted = map_texts(
            texts, partial(_extract_entities_and_terms, detectors), ENTITY_TERMS_SCHEMA
        )
        deduplicated = extracted.groupBy(text_digest()).agg(
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("entities", "terms")),
        )
        pii_texts = scratch.table(deduplicated, "exposed")
        members = scratch.table(
            _build_cohort_members(pii_texts, criterion.least_texts), "cohorts"
        )
        frequency_bounds = members.groupBy("digest").agg(
            F.min("entity_docs").alias("rarest"),
            F.max("entity_docs").alias("commonest"),
        )
        annotated = scratch.table(
            pii_texts.drop("entities").join(frequency_bounds, "digest"), "described"
        )
        scratch.drop(pii_texts)

        partial_counts = map_texts(
            texts,
            _count_doc_frequencies,
            "term string, docs bigint",
            COUNTING_BATCH_BYTES,
        )
        term_counts = scratch.table(
            partial_counts.groupBy("term").agg(F.sum("docs").alias("term_docs")),
            "terms",
        )
        postings = lookup_join(
            annotated.withColumn("term", F.explode("terms")).drop("terms"),
            term_counts,
            ["term"],
        )
        postings = scratch.table(
            postings.filter(criterion.is_within_reach("commonest")).drop("commonest"),
            "uses",
        )
        scratch.drop(annotated, term_counts)

        disclosing = _find_cross_text_disclosures(
            postings.drop("rarest"), members, criterion, scratch
        )
        if criterion.least_texts <= 1:
            # Counting co-occurrences in a single text, a term's PMI is highest with that text's rarest entity.
            single_text_disclosures = postings.filter(
                criterion.holds(F.col("copies"), "rarest")
            )
            disclosing = disclosing.union(
                single_text_disclosures.select("digest", "term")
            )
        return scratch.keep(
            disclosing.groupBy("digest").agg(F.collect_set("term").alias("terms")),
            "disclosing-terms",
        )


def _build_cohort_members(pii_texts: DataFrame, least_texts: int) -> DataFrame:
    """Map each text to its cohorts: groups of entities that occur in exactly the same texts and so share statistics.

    A cohort's ``host`` is its text with the most terms.
    """
    mentions = pii_texts.select(
        "digest",
        "copies",
        F.size("terms").alias("size"),
        F.explode("entities").alias("entity"),
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("entity_docs"),
        F.count("*").alias("texts"),
        F.bit_xor(F.xxhash64("digest")).alias("cohort"),
        F.max(F.struct("size", "digest"))["digest"].alias("host"),
    )
    eligible_mentions = lookup_join(
        mentions, entity_stats.filter(F.col("texts") >= least_texts), ["entity"]
    )
    return eligible_mentions.select(
        "digest", "cohort", "entity_docs", "host"
    ).distinct()


def _get_non_host_cohorts(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the ``cohorts`` of each text, excluding those for which it is the host.

    A text with more than ``LIST_COHORT_THRESHOLD`` such cohorts is treated as a list. Cohorts that share the same host
    and lists are merged into a ``pool``. Lists reference the pool instead, which acts as a single cohort with the
    lowest document frequency of its members.
    """
    non_hosts = members.filter("digest != host")
    list_flags = non_hosts.groupBy("digest").agg(
        (F.count("*") > LIST_COHORT_THRESHOLD).alias("is_list")
    )
    non_hosts = lookup_join(non_hosts, list_flags, ["digest"])
    pool_id = F.xxhash64(F.bit_xor(F.xxhash64("digest")), F.first("host")).alias("pool")
    pools = non_hosts.filter("is_list").groupBy("cohort").agg(pool_id)
    non_hosts = scratch.table(
        lookup_join(non_hosts, pools, ["cohort"], "left"), "guests"
    )

    list_members = non_hosts.filter("is_list")
    min_frequencies = list_members.groupBy("pool").agg(
        F.min("entity_docs").alias("entity_docs")
    )
    pooled = lookup_join(
        list_members.select("digest", "host", "pool").distinct(),
        min_frequencies,
        ["pool"],
    )
    pooled = pooled.withColumnRenamed("pool", "cohort").withColumn(
        "is_pool", F.lit(True)
    )
    unpooled = non_hosts.filter("NOT is_list").withColumnRenamed("is_list", "is_pool")
    combined = unpooled.unionByName(pooled, allowMissingColumns=True)
    return combined.groupBy("digest").agg(
        F.collect_list(F.struct(*COHORT_COLUMNS)).alias("cohorts")
    )


def _find_cross_text_disclosures(
    postings: DataFrame,
    members: DataFrame,
    criterion: _DisclosureCriterion,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return (``digest``, ``term``) rows for terms that disclose a cohort and co-occur with it outside its host.

    Cohort-term pairs are generated only from a cohort's short (non-list) texts, then looked up in its pool and host.
    This avoids cross joining long directories of the same addresses with their own terms. A term that appears in none
    of the short texts is tested against the pool, since it discloses some cohort in the pool if and only if it
    discloses the rarest one.
    """
    cooccurrences = lookup_join(
        postings, _get_non_host_cohorts(members, scratch), ["digest"]
    ).select(*postings.columns, F.inline("cohorts"))
    may_disclose = F.col("is_pool") | criterion.holds(
        F.least("entity_docs", "term_docs")
    )
    cooccurrences = scratch.table(cooccurrences.filter(may_disclose), "meetings")

    pairs = cooccurrences.groupBy(*COHORT_COLUMNS, "term", "term_docs").agg(
        F.sum("copies").alias("joint_docs"), F.count("*").alias("texts")
    )
    pool_counts = cooccurrences.filter("is_pool").groupBy(
        F.col("cohort").alias("pool"), "term"
    )
    pool_counts = pool_counts.agg(
        F.sum("copies").alias("pool_docs"), F.count("*").alias("pool_texts")
    )
    host_counts = postings.selectExpr("digest AS host", "term", "copies AS host_docs")
    pairs = lookup_join(
        lookup_join(pairs, pool_counts, ["pool", "term"], "left"),
        host_counts,
        ["host", "term"],
        "left",
    )
    pairs = pairs.fillna(0, ["pool_docs", "pool_texts", "host_docs"])
    has_min_support = (
        F.expr("texts + pool_texts + least(host_docs, 1)") >= criterion.least_texts
    )
    flagged = pairs.filter(
        has_min_support & criterion.holds(F.expr("joint_docs + pool_docs + host_docs"))
    )
    flagged = scratch.table(
        flagged.select("cohort", "term", "host", "host_docs", "pool", "pool_docs"),
        "risky-pairs",
    )
    disclosed = (
        flagged.select("cohort", "term")
        .union(flagged.filter("pool_docs > 0").select("pool", "term"))
        .distinct()
    )
    non_host_disclosures = lookup_join(
        cooccurrences, disclosed, ["cohort", "term"]
    ).select("digest", "term")
    return non_host_disclosures.union(
        flagged.filter("host_docs > 0").select("host", "term")
    )


def _decode_text(text: bytes) -> str:
    return text.decode(errors="replace")


def _extract_terms(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms (words and stems), and the text and term indices of each distinct pair, sorted by text."""
    words = TokenizedTexts(
        [_decode_text(text).encode() for text in texts], ALPHANUMERIC
    )
    encoded_words = words.strings().dictionary_encode()
    vocabulary = encoded_words.dictionary.cast(pa.string())
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(vocabulary, 0, STEM_LENGTH), STEM_MARKER, ""
    )
    stems = stems.dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    text = bounds_to_segment_ids(words.bounds) << 32
    pairs = np.sort(
        np.concatenate(
            [
                text + word_ids,
                text + len(vocabulary) + stems.indices.to_numpy()[word_ids],
            ]
        )
    )
    pairs = pairs[run_start_mask(pairs)]
    return (
        pa.concat_arrays([vocabulary, stems.dictionary]),
        pairs >> 32,
        pairs & 0xFFFFFFFF,
    )


def _count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
    terms, _, term_ids = _extract_terms(batch["text"].to_pylist())
    return {"term": terms, "docs": np.bincount(term_ids, minlength=len(terms))}


def _extract_entities_and_terms(
    detectors: Sequence[Detector], batch: pa.RecordBatch
) -> Columns:
    texts, entities = [], []
    for text in map(_decode_text, batch["text"].to_pylist()):
        if spans := find_entities(text, detectors):
            texts.append(text)
            entities.append(sorted({normalize_entity(text, span) for span in spans}))
    terms, text_ids, term_ids = _extract_terms([text.encode() for text in texts])
    bounds = text_ids.searchsorted(np.arange(len(texts) + 1))
    return {
        "text": texts,
        "entities": entities,
        "terms": list_array(terms.take(term_ids), bounds),
    }


def _iter_term_redactions(
    text: str, entities: Sequence[Span], disclosing: set[str]
) -> Iterator[tuple[Span, str]]:
    """Yield the span and replacement of each word whose term or stem is disclosing, skipping words inside entities."""
    entity_mask = np.zeros(len(text), bool)
    for entity in entities:
        entity_mask[entity.start : entity.end] = True
    for word in WORD_PATTERN.finditer(text):
        term = word[0].encode().lower().decode()
        stem_discloses = term[:STEM_LENGTH] + STEM_MARKER in disclosing
        if (stem_discloses or term in disclosing) and not entity_mask[
            word.start() : word.end()
        ].all():
            redact_fully = stem_discloses or len(term) <= STEM_LENGTH
            yield Span("term", *word.span()), (
                REDACTED_TEXT if redact_fully else word[0][:STEM_LENGTH] + STEM_MARKER
            )


def _redact_text(
    detectors: Sequence[Detector], raw: bytes, disclosing: list[str] | None
) -> tuple[list[Span], str]:
    text = _decode_text(raw)
    entities = find_entities(text, detectors)
    edits = [(entity, f"[{entity.kind.upper()}]") for entity in entities]
    if disclosing:
        edits = sorted(
            [*edits, *_iter_term_redactions(text, entities, set(disclosing))],
            key=lambda edit: edit[0].start,
        )
    parts, cursor = [], 0
    for span, replacement in edits:
        if span.end > cursor:
            parts += [text[cursor : span.start], replacement]
            cursor = span.end
    return [span for span, _ in edits], "".join([*parts, text[cursor:]])
