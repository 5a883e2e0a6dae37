"""Detect passages duplicated across documents, using a word-level sparse suffix array.

Each window of ``min_words`` words selects a minimiser: the position of its ``head_words``-word
n-gram (the head) with the smallest hash. Identical windows select the same position, so indexing
only the suffixes at minimisers, about one position in 16, finds every duplicate. Suffixes whose
head occurs in only one document are filtered out. Spark sorts the rest, then adjacent suffixes are
compared and matches are extended in both directions to find the windows shared across documents.

To limit skew, a frequent head is salted into buckets of bounded size (the ``piece`` column). Each
bucket resolves its local matches and emits one fingerprint per distinct window for a global pass,
so the result is exact regardless of the salting. Words are compared by hash: 64 bits for a head
and 32 bits for each context word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialyield.llm.grouping import (
    select_id_and_text,
    filter_by_keys,
    set_default_arrow_batch_size,
    row_key,
)
from dialyield.llm.text_arrays import (
    WordSpans,
    byte_to_code_point_offsets,
    combine_hashes,
    ngram_hashes,
    to_list_array,
    mix64,
    run_starts,
    split_on_whitespace,
    text_bytes,
    split_text_batches,
)
from dialyield.sources.scratch import frees_scratch, materialize

_DOC_KEYS = ["doc_id", "text_version"]


@dataclass(frozen=True)
class PassageConfig:
    """Passage matching settings. Only ``min_words`` affects results; the rest tune performance."""

    min_words: int = 50
    head_words: int = 20
    piece_suffixes: int = 512

    @property
    def margin(self) -> int:
        """Number of words in a window that are outside its head."""
        return self.min_words - self.head_words


@frees_scratch
def find_repeats(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per document that shares ``min_words`` consecutive words with another.

    ``spans`` holds the duplicated ranges as end-exclusive code point offsets, and ``cuts`` holds
    the ranges that also occur under a smaller ``doc_id``. ``n_repeated_words`` and ``n_cut_words``
    are their word counts, out of ``n_words``. ``text_version`` distinguishes texts with the same id.

    Texts are split on ASCII whitespace. Matching is case-sensitive and ignores spacing. Rows with
    the same ``doc_id`` never match each other. Null ids and null or short texts produce no output,
    duplicate rows are deduplicated, and other columns are ignored.
    """
    if not 0 < passages.head_words < passages.min_words:
        raise ValueError("head_words must be positive and below min_words")
    set_default_arrow_batch_size(docs.sparkSession)
    texts_df = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    texts_df = texts_df.withColumn("text_version", row_key().version)
    positions_df = materialize(
        _find_shared_minimisers(texts_df, passages), "shared-places"
    )
    candidates_df = filter_by_keys(
        texts_df, F.col("doc_id"), positions_df.select("doc_id")
    ).dropDuplicates(_DOC_KEYS)
    candidates_df = materialize(
        candidates_df.join(positions_df, _DOC_KEYS), "involved-texts"
    )
    suffixes_df = _build_suffixes(candidates_df, passages).repartition("head", "piece")
    matches_df = _matches(
        suffixes_df.sortWithinPartitions("head", "piece", "after"), passages
    )
    runs_df = (
        _resolve_split_heads(materialize(matches_df, "matches"))
        .groupBy(*_DOC_KEYS)
        .agg(F.collect_list(F.struct("start", "end", "later")).alias("runs"))
    )
    return _merge_runs_into_spans(candidates_df.drop("places").join(runs_df, _DOC_KEYS))


def remove_repeats(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove the ``cuts`` found by ``find_repeats`` from ``text``, keeping all rows and columns.

    Each duplicated passage is kept in the document with the smallest ``doc_id``. Texts without
    cuts, including nulls, are unchanged.
    """
    cuts_df = (
        find_repeats(docs, passages)
        .filter("n_cut_words > 0")
        .select(
            F.struct("doc_id", F.col("text_version").alias("version")).alias("doc"),
            "cuts",
        )
    )
    keyed_df = docs.select(F.struct("*").alias("row"), row_key().alias("doc"))
    joined_df = keyed_df.join(cuts_df, "doc", "left")
    text = F.col("row.text")
    retained_segments = F.zip_with(
        F.array_prepend("cuts.end", 0),
        F.array_append("cuts.start", F.length(text)),
        lambda start, end: F.substring(text, start + 1, end - start),
    )
    deduplicated_text = F.coalesce(F.array_join(retained_segments, ""), text)
    return joined_df.select(
        F.col("row").withField("text", deduplicated_text).alias("row")
    ).select("row.*")


class _Minimisers:
    """Minimisers of a batch of texts, with the word position, text and window range of each."""

    def __init__(self, texts: pa.Array, passages: PassageConfig) -> None:
        self.words = split_on_whitespace(texts)
        self.hashes = self.words.hashes()
        head_hashes = ngram_hashes(self.hashes, passages.head_words)
        # Pack the position into the low bits so the sliding minimum breaks ties to the left.
        position_mask = np.uint64(0xFFFFFFFF)
        sliding_min = (head_hashes & ~position_mask) | np.arange(
            len(head_hashes), dtype=np.uint64
        )
        width = 1
        while width <= passages.margin:
            step = min(width, passages.margin + 1 - width)
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            width = width + step
        window_starts = np.flatnonzero(self.words.words_left() >= passages.min_words)
        min_positions = (sliding_min[window_starts] & position_mask).view(np.int64)
        is_first_window = run_starts(min_positions)
        self.at = min_positions[is_first_window]
        self.heads = head_hashes[self.at].view(np.int64)
        # A minimiser's windows start ``least_before`` to ``most_before`` words before it.
        self.most_before = self.at - window_starts[is_first_window]
        self.least_before = self.at - window_starts[np.roll(is_first_window, -1)]
        self.text = np.searchsorted(self.words.bounds, self.at, "right") - 1
        self.place = (self.at - self.words.bounds[self.text]).astype(np.int32)


def _find_shared_minimisers(texts_df: DataFrame, passages: PassageConfig) -> DataFrame:
    """Collect each document's minimisers whose head occurs in another, with salt bucket counts."""

    def extract_minimisers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            minimisers = _Minimisers(batch["text"], passages)
            doc_keys = batch.select(_DOC_KEYS).take(minimisers.text)
            yield pa.record_batch(
                [*doc_keys.columns, minimisers.place, minimisers.heads],
                [*_DOC_KEYS, "place", "head"],
            )

    schema = "doc_id long, text_version long, place int, head long"
    minimisers_df = materialize(
        texts_df.mapInArrow(extract_minimisers, schema), "minimisers"
    )
    head_stats_df = minimisers_df.groupBy("head").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        F.ceil(F.count("*") / passages.piece_suffixes).alias("pieces"),
    )
    # Materialize both sides of the join so AQE can split the skewed partition of a hot key.
    shared_heads_df = materialize(
        head_stats_df.filter("shared").drop("shared"), "shared-heads"
    )
    return (
        minimisers_df.join(shared_heads_df, "head")
        .groupBy(*_DOC_KEYS)
        .agg(F.collect_set(F.struct("place", "pieces")).alias("places"))
    )


def _build_suffixes(candidates_df: DataFrame, passages: PassageConfig) -> DataFrame:
    """Build one row per candidate suffix, with the left and right context its windows cover."""
    word_offsets = np.arange(passages.margin)

    def encode_context(
        word_hashes: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        matrix = word_hashes.take(positions, mode="clip") * (
            word_offsets < lengths[:, None]
        )
        fixed_size_binary = pa.Array.from_buffers(
            pa.binary(4 * len(word_offsets)), len(matrix), [None, pa.py_buffer(matrix)]
        )
        return fixed_size_binary.cast(pa.binary())

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            minimisers = _Minimisers(batch["text"], passages)
            text_idx, (doc_positions, n_buckets) = _flatten_struct_lists(
                batch["places"]
            )
            word_idx = minimisers.words.bounds[text_idx] + doc_positions
            minimiser_idx = np.searchsorted(minimisers.at, word_idx)
            least_before = minimisers.least_before[minimiser_idx]
            most_before = minimisers.most_before[minimiser_idx]
            word_hashes = mix64(minimisers.hashes).astype(np.uint32)
            yield pa.record_batch(
                {
                    **{name: batch[name].take(text_idx) for name in _DOC_KEYS},
                    "place": doc_positions,
                    "pieces": n_buckets,
                    "head": minimisers.heads[minimiser_idx],
                    "least_before": least_before,
                    "most_before": most_before,
                    "after": encode_context(
                        word_hashes,
                        word_idx[:, None] + passages.head_words + word_offsets,
                        len(word_offsets) - least_before,
                    ),
                    "before": encode_context(
                        word_hashes, word_idx[:, None] - 1 - word_offsets, most_before
                    ),
                }
            )

    return candidates_df.mapInArrow(
        extract_suffixes,
        "doc_id long, text_version long, place int, pieces long, head long, least_before long,"
        " most_before long, after binary, before binary",
    ).withColumn("piece", F.pmod(F.xxhash64(*_DOC_KEYS, "place"), F.col("pieces")))


def _flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per field."""
    row_idx = np.repeat(np.arange(len(lists)), lists.value_lengths())
    return row_idx, [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]


def _matches(suffixes_df: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return the ``repeated`` word runs, plus unresolved windows keyed by a ``window`` hash."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            # Buffer the last bucket because it may continue in the next batch.
            rows = pa.concat_batches([*carryover, batch])
            last_bucket_start = np.flatnonzero(_piece_starts(rows))[-1]
            carryover = [rows.slice(last_bucket_start)]
            if last_bucket_start:
                yield from _extend_matches(rows.slice(0, last_bucket_start), passages)
        for rows in carryover:
            yield from _extend_matches(rows, passages)

    return suffixes_df.mapInArrow(
        match_partition,
        "doc_id long, text_version long, start long, end long, repeated boolean, later boolean,"
        " window long",
    )


def _piece_starts(batch: pa.RecordBatch) -> np.ndarray:
    return run_starts(batch["head"].to_numpy(), batch["piece"].to_numpy())


def _common_prefix_lengths(
    contexts: np.ndarray, is_bucket_start: np.ndarray
) -> np.ndarray:
    """Return each sorted context's common prefix length with the previous; -1 at bucket starts."""
    lengths = np.logical_and.accumulate(
        contexts == np.roll(contexts, 1, axis=0), axis=1
    ).sum(axis=1)
    return np.where(is_bucket_start, -1, lengths)


def _prefix_hashes(contexts: np.ndarray) -> np.ndarray:
    """Return a matrix whose column n holds the hash of the first n words of each context."""
    positional_hashes = mix64(
        contexts + (np.arange(contexts.shape[1], dtype=np.uint64) << np.uint64(32))
    )
    return np.pad(positional_hashes.cumsum(axis=1), ((0, 0), (1, 0)))


def _extend_matches(
    batch: pa.RecordBatch, passages: PassageConfig
) -> Iterator[pa.RecordBatch]:
    """Extend matches left and right within complete buckets of the suffix array.

    The adjacent suffix may not have the longest match to the left, so longest common prefixes
    (LCP) are computed in two sort orders: by right context and by left context. Two suffixes share
    a window if they fall in the same run of sufficiently long matches in both orders.
    """
    margin = passages.margin
    doc_ids, doc_positions, head_hashes, n_buckets, least_before, most_before = (
        batch[name].to_numpy()
        for name in ("doc_id", "place", "head", "pieces", "least_before", "most_before")
    )
    right_context, left_context = (
        text_bytes(batch[name])[0].view(np.uint32).reshape(-1, margin)
        for name in ("after", "before")
    )
    is_bucket_start = _piece_starts(batch)
    left_order = np.lexsort(
        [left_context.view(f"S{4 * margin}")[:, 0], is_bucket_start.cumsum()]
    )
    right_lcp = _common_prefix_lengths(right_context, is_bucket_start)
    left_lcp = _common_prefix_lengths(left_context[left_order], is_bucket_start)
    left_rank = np.argsort(left_order)

    # Entry (i, n) describes the window that starts n words before suffix i.
    is_repeated, is_later, is_first = np.zeros((3, len(batch), margin + 1), bool)
    for n in range(margin + 1):
        candidate_idx = np.flatnonzero((least_before <= n) & (n <= most_before))
        group_keys = ((right_lcp < margin - n).cumsum() << 32) + (
            left_lcp < n
        ).cumsum()[left_rank]
        candidate_idx = candidate_idx[np.argsort(group_keys[candidate_idx])]
        is_group_start = run_starts(group_keys[candidate_idx])
        candidate_doc_ids = doc_ids[candidate_idx]
        group_starts = np.flatnonzero(is_group_start)
        group_ids = is_group_start.cumsum() - 1
        min_doc_ids = np.minimum.reduceat(candidate_doc_ids, group_starts)[group_ids]
        is_repeated[candidate_idx, n] = (
            min_doc_ids
            < np.maximum.reduceat(candidate_doc_ids, group_starts)[group_ids]
        )
        is_later[candidate_idx, n], is_first[candidate_idx, n] = (
            min_doc_ids < candidate_doc_ids,
            min_doc_ids == candidate_doc_ids,
        )

    def build_runs(
        suffix_idx, max_offset, min_offset, later_flag, window_hashes=None
    ) -> pa.RecordBatch:
        window_column = (
            pa.nulls(len(suffix_idx), pa.int64())
            if window_hashes is None
            else window_hashes.view(np.int64)
        )
        return pa.record_batch(
            {
                **{name: batch[name].take(suffix_idx) for name in _DOC_KEYS},
                "start": doc_positions[suffix_idx] - max_offset,
                "end": doc_positions[suffix_idx] - min_offset + passages.min_words,
                "repeated": is_repeated[suffix_idx, max_offset],
                "later": np.full(len(suffix_idx), later_flag),
                "window": window_column,
            }
        )

    # All windows of a suffix contain its head, so the matching ones merge into a single run.
    for mask, later_flag in ((is_later, True), (is_repeated & is_first, False)):
        suffix_idx = np.flatnonzero(mask.any(axis=1))
        mask = mask[suffix_idx]
        yield build_runs(
            suffix_idx,
            margin - mask[:, ::-1].argmax(axis=1),
            mask.argmax(axis=1),
            later_flag,
        )
    salted_idx = np.flatnonzero(n_buckets > 1)
    row_idx, n = np.nonzero(is_first[salted_idx])
    context_hashes = (
        _prefix_hashes(left_context[salted_idx])[row_idx, n],
        _prefix_hashes(right_context[salted_idx])[row_idx, margin - n],
    )
    yield build_runs(
        salted_idx[row_idx],
        n,
        n,
        False,
        combine_hashes(
            0, head_hashes[salted_idx[row_idx]].view(np.uint64), *context_hashes
        ),
    )


def _resolve_split_heads(matches_df: DataFrame) -> DataFrame:
    """Resolve the windows of salted heads by comparing the first occurrence from each bucket."""
    window_spec = Window.partitionBy("window")
    min_doc_id = F.min("doc_id").over(window_spec)
    max_doc_id = F.max("doc_id").over(window_spec)
    resolved_df = matches_df.filter("window IS NOT NULL").withColumns(
        {
            "later": min_doc_id < F.col("doc_id"),
            "repeated": (min_doc_id < max_doc_id) | F.max("repeated").over(window_spec),
        }
    )
    return matches_df.filter("window IS NULL").unionByName(
        resolved_df.filter("repeated")
    )


def _merge_runs_into_spans(texts_df: DataFrame) -> DataFrame:
    """Merge each document's word runs into spans with code point offsets."""

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_on_whitespace(batch["text"])
            text_idx, (starts, ends, is_later) = _flatten_struct_lists(batch["runs"])
            starts = starts + words.bounds[text_idx]
            ends = ends + words.bounds[text_idx]
            n_repeated, spans = _compute_coverage(words, starts, ends)
            n_cut, cuts = _compute_coverage(words, starts[is_later], ends[is_later])
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in _DOC_KEYS},
                    "n_words": np.diff(words.bounds),
                    "n_repeated_words": n_repeated,
                    "n_cut_words": n_cut,
                    "spans": spans,
                    "cuts": cuts,
                }
            )

    spans_type = "array<struct<start: int, end: int>>"
    return texts_df.mapInArrow(
        merge_runs,
        "doc_id long, text_version long, n_words long, n_repeated_words long, n_cut_words long,"
        f" spans {spans_type}, cuts {spans_type}",
    )


def _compute_coverage(
    words: WordSpans, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return, per text, the number of words covered by any run and the merged spans."""
    size = len(words.starts) + 1
    covered_idx = np.flatnonzero(
        (
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        ).cumsum()
    )
    text_idx = np.searchsorted(words.bounds, covered_idx, "right") - 1
    is_span_start = run_starts(covered_idx - np.arange(len(covered_idx)), text_idx)
    first_word = covered_idx[is_span_start]
    last_word = covered_idx[np.roll(is_span_start, -1)]
    byte_offsets = (
        words.text_bounds[text_idx[is_span_start]],
        words.starts[first_word],
        words.ends[last_word],
    )
    text_starts, span_starts, span_ends = byte_to_code_point_offsets(
        words.data, np.stack(byte_offsets)
    ).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [span_starts - text_starts, span_ends - text_starts], ["start", "end"]
    )
    counts = np.diff(np.searchsorted(covered_idx, words.bounds))
    return counts, to_list_array(
        spans, np.searchsorted(covered_idx[is_span_start], words.bounds)
    )
