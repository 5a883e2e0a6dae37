"""Detect and mask PII using regex patterns and a skip-chain conditional random field (CRF).

Validated patterns detect emails, IP addresses, card numbers and international phone numbers. The
CRF treats these as observed labels and predicts the rest: names, local phone numbers and card
suffixes. Skip edges link mentions of the same word or number within a document, so a name that
follows "Dr." once is masked everywhere. Each document is processed by one task, with no shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialyield.llm.grouping import select_id_and_text, set_default_arrow_batch_size
from dialyield.llm.pii_examples import Example, generate_examples
from dialyield.llm.pii_mentions import LABELS, Mentions
from dialyield.llm.pii_patterns import find_pattern_spans
from dialyield.llm.skip_chain import UNKNOWN, SkipChainCrf, fit_crf
from dialyield.llm.text_arrays import (
    byte_to_code_point_offsets,
    to_list_array,
    split_text_batches,
)

MIN_PROBABILITY = 0.8  # minimum marginal probability for the CRF to add a span


@cache
def default_model() -> SkipChainCrf:
    """Return the CRF trained on synthetic examples, cached per process."""
    return _fit(generate_examples())


def fit_personal_data(labeled_df: DataFrame, max_examples: int = 2000) -> SkipChainCrf:
    """Train a CRF on ``text`` with manually annotated ``spans`` (``kind``, ``start``, ``end``).

    Collects at most ``max_examples`` rows, sampled by text hash, and combines them with the
    synthetic examples. Rows where either column is null are ignored.
    """
    sample_df = (
        labeled_df.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
    )
    labeled_examples = [
        (text, [(s.kind, s.start, s.end) for s in spans])
        for text, spans in sample_df.collect()
    ]
    return _fit([*generate_examples(), *labeled_examples])


def _fit(examples: Sequence[Example]) -> SkipChainCrf:
    mentions = Mentions(pa.array([text for text, _ in examples]))
    spans = [
        (
            LABELS.index(kind),
            *(text_start + len(text[:offset].encode()) for offset in offsets),
        )
        for text_start, (text, annotations) in zip(mentions.words.text_bounds, examples)
        for kind, *offsets in annotations
    ]
    labels = mentions.labels_of(np.array(spans), LABELS.index("none"))[mentions.nodes]
    observed = mentions.graph.observed
    return fit_crf(
        mentions.graph, np.where(observed == UNKNOWN, labels, observed), len(LABELS)
    )


def find_personal_data(
    docs: DataFrame,
    model: SkipChainCrf | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for every row of ``docs`` (``doc_id``, ``text``).

    A span has a ``kind``, ``start`` and ``end`` in code points (end exclusive), and ``by_pattern``.
    Spans are ordered by kind (email, ip, card, phone, name), then start. Matches of different
    patterns may overlap; CRF spans never overlap another span. A null or empty text has no spans,
    null and duplicate ids pass through, and other columns are ignored.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    model = model or default_model()

    def detect_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            spans = detect_spans(batch["text"], model, min_probability)
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    span_schema = "struct<kind: string, start: long, end: long, by_pattern: boolean>"
    return select_id_and_text(docs).mapInArrow(
        detect_in_batches, f"doc_id long, spans array<{span_schema}>"
    )


def mask_personal_data(
    docs: DataFrame,
    model: SkipChainCrf | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like [EMAIL], keeping all rows and columns.

    Overlapping spans are merged into one tag. Null texts and texts without spans are unchanged.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    model = model or default_model()

    @F.arrow_udf("string")
    def mask_or_null(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_text(text.as_py(), spans.as_py()) if len(spans) else None
                for batch in split_text_batches([pa.record_batch({"text": texts})])
                for text, spans in zip(
                    batch["text"], detect_spans(batch["text"], model, min_probability)
                )
            ],
            pa.string(),
        )

    text = F.col("text").cast("string")
    return docs.withColumn("text", F.coalesce(mask_or_null(text), text))


def _mask_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    masked = "".join([*parts, text[cursor:]])
    # Masking can expose a match that failed validation because it extended into an adjacent span.
    new_matches = find_pattern_spans(masked.encode("ascii", "replace"))
    new_spans = [
        {"kind": kind, "start": start, "end": end} for kind, start, end in new_matches
    ]
    return _mask_text(masked, new_spans) if new_spans else masked


def detect_spans(
    texts: pa.Array, model: SkipChainCrf, min_probability: float
) -> pa.ListArray:
    """Return the PII spans for each text in a batch."""
    mentions = Mentions(texts)
    marginals = model.marginals(mentions.graph)
    is_confident = (marginals.max(axis=1) >= min_probability) & (
        mentions.graph.observed == UNKNOWN
    )
    node_labels = marginals.argmax(axis=1) * is_confident
    name_label = LABELS.index("name")
    word_labels = np.zeros(len(mentions.words.starts), np.int8)
    word_labels[mentions.nodes] = node_labels
    word_labels[mentions.plain_mentions(node_labels == name_label)] = name_label
    pii_indices = np.flatnonzero(word_labels)
    labels = word_labels[pii_indices]
    is_span_start = ~mentions.goes_on(pii_indices) | (labels != np.roll(labels, 1))
    first = pii_indices[is_span_start]
    last = pii_indices[np.roll(is_span_start, -1)]
    crf_spans = np.stack(
        [labels[is_span_start], mentions.words.starts[first], mentions.words.ends[last]]
    )

    label, start, end = np.hstack([mentions.matches.T, crf_spans])
    data = mentions.words.data
    text_bounds = mentions.words.text_bounds
    text_indices = np.searchsorted(text_bounds, start, "right") - 1
    order = np.lexsort([start, label, text_indices])
    text_start, start, end = byte_to_code_point_offsets(
        data, np.stack([text_bounds[text_indices], start, end])[:, order]
    )
    by_pattern = order < len(mentions.matches)
    fields = (
        pa.array(LABELS).take(label[order]),
        start - text_start,
        end - text_start,
        by_pattern,
    )
    spans = pa.StructArray.from_arrays(fields, ["kind", "start", "end", "by_pattern"])
    return to_list_array(
        spans, np.searchsorted(text_indices[order], np.arange(len(text_bounds)))
    )
