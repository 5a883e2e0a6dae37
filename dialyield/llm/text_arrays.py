"""Words and their hashes for a batch of texts at once, as NumPy arrays. Runs inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of ``text``.

    Working arrays are many times larger than their text; this keeps them small and in the cache.
    """
    for batch in batches:
        blocks = text_bytes(batch["text"])[1][:-1] // size
        starts = np.flatnonzero(run_starts(blocks)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the n + 1 bounds between them. Null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one (the SplitMix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(seed: int, *parts: np.ndarray) -> np.ndarray:
    """One hash for each tuple of hashes; the order of the parts matters."""
    total = parts[0] + np.uint64(seed)
    for part in parts[1:]:
        total *= _HASH_MULTIPLIER
        total += part
    return mix64(total)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` values from each position on, with zeros beyond the last."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    return combine_hashes(
        width, *(padded[shift : shift + len(hashes)] for shift in range(width))
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, read eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long = np.flatnonzero(sizes > 8)
    if len(long):
        counts = (sizes[long] - 1) >> 3
        span = np.repeat(long, counts)
        shift = 8 * positions_within_runs(counts) + 8
        rest = (
            eights[starts[span] + shift]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span] - shift, 8)]
        )
        rest = mix64(rest + shift.view(np.uint64) * _HASH_MULTIPLIER)
        hashes[long] += np.add.reduceat(rest, lengths_to_offsets(counts)[:-1])
    return hashes + sizes.view(np.uint64) * _HASH_MULTIPLIER


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The n + 1 bounds of consecutive runs with these lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of the consecutive runs with these lengths."""
    bounds = lengths_to_offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def offsets_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each that differs from the one before in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def sort_and_deduplicate_runs(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each run in rising order, and their bounds. Reorders ``values``."""
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    new = run_starts(values)
    new[bounds[bounds < len(values)]] = True
    kept = np.flatnonzero(new)
    return values[kept], np.searchsorted(kept, bounds)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Consecutive runs of values as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of an Arrow column of lists, end to end, and the bounds of the lists."""
    counts = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(counts)


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Which bytes lie in a range of ASCII characters."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    return data | (between(data, "A", "Z").view(np.uint8) * np.uint8(32))


@dataclass(frozen=True)
class WordSpans:
    """The words of several texts, as byte spans of ``data``."""

    data: np.ndarray
    text_bounds: np.ndarray  # text i is data[text_bounds[i]:text_bounds[i + 1]]
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i] up to bounds[i + 1]

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A hash of each word; ``fold_case`` reads A-Z as a-z."""
        data = ascii_lower(self.data) if fold_case else self.data
        return span_hashes(data, self.starts, self.ends)

    def words_left(self) -> np.ndarray:
        """For each word, how many its text has from there on, itself included."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Words as runs of anything but ASCII white space."""
    data, text_bounds = text_bytes(texts)
    return _word_spans_from_mask(
        data, text_bounds, (data != ord(" ")) & ~between(data, "\t", "\r")
    )


def split_alphanumeric_words(texts: pa.Array) -> WordSpans:
    """Words as runs of letters and digits.

    Beyond ASCII, all but Latin-1 signs, U+2000 to U+2FFF and emoji count as letters.
    """
    data, text_bounds = text_bytes(texts)
    inside = (
        between(data | np.uint8(32), "a", "z")
        | between(data, "0", "9")
        | (data >= 0x80)
    )
    for lead, size in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        inside[np.flatnonzero(data == lead)[:, None] + np.arange(size)] = False
    return _word_spans_from_mask(data, text_bounds, inside)


def _word_spans_from_mask(
    data: np.ndarray, text_bounds: np.ndarray, inside: np.ndarray
) -> WordSpans:
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[text_bounds] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return WordSpans(
        data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
    )


def byte_to_code_point_offsets(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Byte positions in UTF-8 ``data`` as positions in code points."""
    return positions - np.searchsorted(np.flatnonzero((data & 0xC0) == 0x80), positions)


class HashIndex:
    """Finds hashes in an ordered array of them; a table of bits turns most absent ones away."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys
        self._mask = (1 << min(24, len(keys).bit_length() + 6)) - 1
        self._maybe = np.zeros(self._mask + 1, bool)
        self._maybe[self._cells(keys)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the hashes that are present, and their positions among the keys."""
        likely = np.flatnonzero(self._maybe.take(self._cells(hashes)))
        at = np.searchsorted(self._keys, hashes[likely])
        present = self._keys.take(at, mode="clip") == hashes[likely]
        return likely[present], at[present]

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & hashes.dtype.type(self._mask)).astype(np.int64)
