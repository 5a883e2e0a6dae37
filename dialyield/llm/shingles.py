"""Build word shingle sets sorted in a global frequency order, rarest first.

Each shingle is encoded as a token: its frequency level in the top byte, then 56 bits of its hash.
Levels come from a fixed-size table of hashed counters over the whole corpus. The order does not
affect the result of a similarity join, but a good one keeps common boilerplate out of its index.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialyield.llm.text_arrays import (
    combine_hashes,
    ngram_hashes,
    sort_and_deduplicate_runs,
    split_on_whitespace,
    split_text_batches,
)

_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 4
_STRIPE_SIZE = 4096  # counters per shuffled row


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes, ignoring ASCII case, and the per-text offsets into them.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words = split_on_whitespace(texts)
    word_hashes = words.hashes(fold_case=True)
    word_counts = np.diff(words.bounds)
    shingles = ngram_hashes(word_hashes, width)
    is_valid = words.words_left() >= width
    short_text_idx = np.flatnonzero((word_counts > 0) & (word_counts < width))
    first_word_idx = words.bounds[short_text_idx]
    shingles[first_word_idx] = combine_hashes(
        width,
        *(
            word_hashes.take(first_word_idx + i, mode="clip")
            * (i < word_counts[short_text_idx])
            for i in range(width)
        )
    )
    is_valid[first_word_idx] = True
    valid_idx = np.flatnonzero(is_valid)
    return shingles[valid_idx], np.searchsorted(valid_idx, words.bounds)


@dataclass(frozen=True)
class ShingleOrder:
    """Converts texts to sorted token sets. Small enough to capture in a task closure."""

    width: int
    counter_bits: int
    levels: Broadcast  # one byte per counter
    first_crowded: (
        int  # tokens below this threshold are guaranteed to have bounded frequency
    )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct tokens in ascending order, and the per-text offsets."""
        hashes, offsets = shingle_hashes(texts, self.width)
        levels = self.levels.value.take(
            _counter_index(hashes, self.counter_bits)
        ).astype(np.int64)
        tokens = (levels << _HASH_BITS) | (
            hashes.view(np.int64) & ((1 << _HASH_BITS) - 1)
        )
        return sort_and_deduplicate_runs(tokens, offsets)


def estimated_count(token: Column) -> Column:
    """Estimate a token's occurrence count from its frequency level."""
    return F.pow(2.0, F.shiftright(token, _HASH_BITS) / _LEVELS_PER_DOUBLING)


def fit_shingle_order(
    texts_df: DataFrame, width: int, counter_bits: int
) -> ShingleOrder:
    """Count all shingles in ``text``, collecting only ``2 ** counter_bits`` sums to the driver."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << counter_bits, np.uint32)
        for batch in split_text_batches(batches):
            hashes, _ = shingle_hashes(batch["text"], width)
            np.add.at(counts, _counter_index(hashes, counter_bits), np.uint32(1))
        yield _pack_stripes(
            {
                offset: counts[offset : offset + _STRIPE_SIZE]
                for offset in range(0, len(counts), _STRIPE_SIZE)
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for offset, counts in _unpack_stripes(batch):
                totals[offset] = totals.get(offset, 0) + counts
        yield _pack_stripes(totals)

    schema = "at int, type string, counts binary"
    partial_counts_df = texts_df.select("text").mapInArrow(count_shingles, schema)
    counts = np.zeros(1 << counter_bits, np.float32)
    for offset, stripe in _unpack_stripes(
        partial_counts_df.repartition("at").mapInArrow(merge_counts, schema).toArrow()
    ):
        counts[offset : offset + _STRIPE_SIZE] = stripe
    # Hash collisions among rare shingles create a noise floor that nearly every counter reaches.
    noise_floor, median_count = np.quantile(counts, [0.01, 0.5]).tolist()

    def count_to_level(count: np.ndarray) -> np.ndarray:
        log_count = _LEVELS_PER_DOUBLING * np.log2(
            1 + np.maximum(count - noise_floor, 0)
        )
        return np.minimum(log_count, 127).astype(np.uint8)

    broadcast_levels = texts_df.sparkSession.sparkContext.broadcast(
        count_to_level(counts)
    )
    return ShingleOrder(
        width,
        counter_bits,
        broadcast_levels,
        int(count_to_level(2 * median_count + 256)) << _HASH_BITS,
    )


def _counter_index(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _pack_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    downcast_stripes = {
        offset: c.astype(np.min_scalar_type(c.max()))
        for offset, c in stripes.items()
        if c.any()
    }
    return pa.record_batch(
        {
            "at": pa.array(downcast_stripes, pa.int32()),
            "type": pa.array(
                [counts.dtype.str for counts in downcast_stripes.values()], pa.string()
            ),
            "counts": pa.array(
                [counts.tobytes() for counts in downcast_stripes.values()], pa.binary()
            ),
        }
    )


def _unpack_stripes(
    packed_stripes: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for offset, dtype, counts in zip(*packed_stripes.columns):
        yield offset.as_py(), np.frombuffer(counts.as_py(), dtype.as_py()).astype(
            np.int64
        )
