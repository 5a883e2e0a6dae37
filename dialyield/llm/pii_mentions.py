"""Build a graph of candidate PII words from a batch of texts. Runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialyield.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from dialyield.llm.skip_chain import NO_FEATURE, UNKNOWN, Graph
from dialyield.llm.text_arrays import (
    ascii_lower,
    between,
    combine_hashes,
    split_alphanumeric_words,
    positions_within_runs,
    run_starts,
    span_hashes,
    text_bytes,
)

LABELS = ("none", *PATTERN_KINDS, "name")

# Word shapes. A number's shape is _NUMBER plus its digit count, capped at 20.
_ABSENT, _LOWER, _TITLE, _UPPER, _MIXED, _NUMBER = range(6)
_MIN_LINK_LENGTH = 3  # in bytes; shorter words, except two-letter ones, match by chance
_LINKED_DIGITS = 4  # numbers are linked if they share this many trailing digits
_IS_CAPITAL = np.array([chr(code).istitle() for code in range(1 << 16)])


class Mentions:
    """A graph whose nodes are capitalised words, words with digits and words in pattern matches.

    Other words are context, or ``plain_mentions`` of a node, which add no evidence of their own.
    Pattern matches enter the graph as observed labels.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = split_alphanumeric_words(texts)
        digit_offsets = np.flatnonzero(between(words.data, "0", "9"))
        self._signs = np.flatnonzero(words.data == ord("@"))
        self.matches = self._matches(digit_offsets)
        self._shapes = self._word_shapes(digit_offsets)
        observed = self.labels_of(self.matches, UNKNOWN)
        self.nodes = np.flatnonzero((self._shapes != _LOWER) | (observed != UNKNOWN))
        self.text = self._texts_of(self.nodes)
        self.starts, self.ends = words.starts[self.nodes], words.ends[self.nodes]
        self._folded = ascii_lower(words.data)
        skip_edges = self._skip_edges(self._in_domains())
        # Repeat mentions get no incoming chain edge, to avoid overcounting a repeated phrase.
        continuations = np.flatnonzero(self.goes_on(self.nodes))
        chain_targets = np.setdiff1d(continuations, skip_edges[1], assume_unique=True)
        self.graph = Graph(
            self._features(skip_edges),
            observed[self.nodes],
            np.stack([chain_targets - 1, chain_targets]),
            skip_edges,
        )

    def labels_of(self, spans: np.ndarray, default: int) -> np.ndarray:
        """Label each word from (label, start, end) byte spans. Earlier rows take precedence."""
        labels = np.full(len(self.words.starts), default, np.int8)
        label, start, end = spans[::-1].T
        first = np.searchsorted(self.words.ends, start, "right")
        counts = np.searchsorted(self.words.starts, end) - first
        labels[np.repeat(first, counts) + positions_within_runs(counts)] = np.repeat(
            label, counts
        )
        return labels

    def goes_on(self, word_indices: np.ndarray) -> np.ndarray:
        """Return a mask of the sorted ``word_indices`` that directly follow the previous entry.

        The gap may contain a bracket and one other byte, but not a line break.
        """
        data = self.words.data
        starts = self.words.starts[word_indices]
        gap_start = np.roll(self.words.ends[word_indices], 1)
        has_bracket = (data.take(gap_start, mode="clip") == ord(")")) | (
            data[starts - 1] == ord("(")
        )
        return (
            ~run_starts(
                word_indices - np.arange(len(word_indices)),
                self._texts_of(word_indices),
            )
            & (starts - gap_start <= 1 + has_bracket)
            & (data[starts - 1] != ord("\n"))
        )

    def plain_mentions(self, node_mask: np.ndarray) -> np.ndarray:
        """Return indices of non-node words that match a ``node_mask`` node in the same text."""
        selected = self.nodes[node_mask & self._linkable()]
        text_indices = np.unique(self._texts_of(selected))
        counts = np.diff(self.words.bounds)[text_indices]
        candidates = np.repeat(
            self.words.bounds[text_indices], counts
        ) + positions_within_runs(counts)
        candidates = np.setdiff1d(candidates, self.nodes, assume_unique=True)
        return candidates[
            np.isin(self._link_keys(candidates), self._link_keys(selected))
        ]

    def _texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.bounds, word_indices, "right") - 1

    def _matches(self, digit_offsets: np.ndarray) -> np.ndarray:
        data = self.words.data
        bounds = self.words.text_bounds
        # Prefilter texts: every pattern requires an @ or at least four digits.
        at_sign_counts = np.diff(np.searchsorted(self._signs, bounds))
        candidates = np.flatnonzero(
            (at_sign_counts > 0)
            | (np.diff(np.searchsorted(digit_offsets, bounds)) >= 4)
        )
        matches = [
            (LABELS.index(kind), text_start + start, text_start + end)
            for text_start, text_end in zip(
                bounds[candidates].tolist(), bounds[candidates + 1].tolist()
            )
            for kind, start, end in find_pattern_spans(
                data[text_start:text_end].tobytes()
            )
        ]
        return np.array(matches, np.int64).reshape(-1, 3)

    def _word_shapes(self, digit_offsets: np.ndarray) -> np.ndarray:
        data = self.words.data
        starts = self.words.starts
        ends = self.words.ends
        second_bytes = data.take(starts + 1, mode="clip")
        shapes = np.full(len(starts), _LOWER, np.uint8)
        capitals = np.flatnonzero(_are_capitals(data, starts))
        is_upper = between(data[ends[capitals] - 1], "A", "Z") | between(
            second_bytes[capitals], "A", "Z"
        )
        shapes[capitals] = np.where(is_upper, _UPPER, _TITLE)
        word_indices, n_digits = np.unique(
            np.searchsorted(starts, digit_offsets, "right") - 1, return_counts=True
        )
        is_number = n_digits == ends[word_indices] - starts[word_indices]
        shapes[word_indices] = np.where(
            is_number, _NUMBER + np.minimum(n_digits, 20), _MIXED
        )
        return shapes

    def _in_domains(self) -> np.ndarray:
        """Return a mask of nodes inside an email domain, which are not personal names."""
        domains = self.matches[self.matches[:, 0] == LABELS.index("email")]
        domains[:, 1] = self._signs[np.searchsorted(self._signs, domains[:, 1])]
        return self.labels_of(domains, UNKNOWN)[self.nodes] != UNKNOWN

    def _linkable(self) -> np.ndarray:
        """Return a mask of nodes long enough to link to other mentions."""
        sizes = self.ends - self.starts
        is_ascii = self.words.data[self.starts] < 0x80
        is_two_letters = (sizes == 2) & is_ascii & (self._shapes[self.nodes] < _MIXED)
        return (sizes >= _MIN_LINK_LENGTH) | is_two_letters

    def _link_keys(self, word_indices: np.ndarray) -> np.ndarray:
        """Hash each word's text index with its case-folded form, or a number's trailing digits."""
        starts = self.words.starts[word_indices]
        ends = self.words.ends[word_indices]
        is_number = self._shapes[word_indices] > _NUMBER
        starts = np.where(is_number, np.maximum(starts, ends - _LINKED_DIGITS), starts)
        hashes = _case_folded_hashes(self.words.data, starts, ends)
        return combine_hashes(0, self._texts_of(word_indices).view(np.uint64), hashes)

    def _skip_edges(self, is_excluded: np.ndarray) -> np.ndarray:
        """Link mentions of the same word (case-insensitive) or number suffix within a text.

        Edges form a binary tree rooted at the first mention: one edge per repeat, and short paths.
        """
        keys = self._link_keys(self.nodes)
        linked = np.flatnonzero(self._linkable() & ~is_excluded)
        linked = linked[np.argsort(keys[linked], kind="stable")]
        rank = positions_within_runs(
            np.diff(np.flatnonzero(run_starts(keys[linked])), append=len(linked))
        )
        repeats = np.flatnonzero(rank)
        return np.stack(
            [
                linked[repeats - rank[repeats] + (rank[repeats] - 1) // 2],
                linked[repeats],
            ]
        )

    def _neighbour(self, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, shape and hash of the word at ``offset``. Numbers hash to their shape."""
        words, indices = self.words, self.nodes + offset
        in_bounds = (indices >= words.bounds[self.text]) & (
            indices < words.bounds[self.text + 1]
        )
        indices = np.where(in_bounds, indices, self.nodes)
        shape = (self._shapes[indices] * in_bounds).astype(np.uint64)
        hashes = span_hashes(self._folded, words.starts[indices], words.ends[indices])
        return indices, shape, np.where(in_bounds & (shape < _NUMBER), hashes, shape)

    def _features(self, skip_edges: np.ndarray) -> np.ndarray:
        words = self.words
        shape = self._shapes[self.nodes].astype(np.uint64)
        prev_index, prev_shape, prev_hash = self._neighbour(-1)
        next_index, next_shape, _ = self._neighbour(1)
        _, prev2_shape, prev2_hash = self._neighbour(-2)
        gap_start = words.ends[prev_index].clip(self.starts - 2, self.starts)
        gap_before = span_hashes(words.data, gap_start, self.starts)
        gap_after = span_hashes(
            words.data,
            self.ends,
            words.starts[next_index].clip(self.ends, self.ends + 2),
        )
        templates = (
            (),
            (prev_hash, gap_before),
            (prev2_hash, prev_hash, gap_before),
            (prev2_hash, prev_shape, gap_before),
            (prev_shape, gap_before, gap_after, next_shape),
            (prev2_shape, prev_shape, gap_before),
            (gap_after, next_shape),
        )
        features = np.stack(
            [
                combine_hashes(100 * n, shape, *parts)
                for n, parts in enumerate(templates, 1)
            ]
        )
        # Only first mentions get a prior, and only numbers use the shape-context features.
        features[0, skip_edges[1]] = features[-3:, shape < _NUMBER] = NO_FEATURE
        return features


def _are_capitals(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a mask of capitals among the UTF-8 characters (up to three bytes) at ``starts``."""
    first = data[starts]
    is_capital = between(first, "A", "Z")
    multibyte = np.flatnonzero((first >= 0xC0) & (first < 0xF0))
    lead, second, third = (
        data.take(starts[multibyte] + n, mode="clip").astype(np.int32) for n in range(3)
    )
    codes = (lead & 0x1F) << 6 | second & 0x3F
    is_capital[multibyte] = _IS_CAPITAL[
        np.where(lead < 0xE0, codes, codes << 6 | third & 0x3F)
    ]
    return is_capital


def _case_folded_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a case-insensitive hash of each span of UTF-8 ``data``. Spans must be sorted."""
    offsets = np.append(np.stack([starts, ends], axis=1), len(data))
    with_gaps = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )
    spans = with_gaps.take(np.arange(0, len(with_gaps), 2))
    folded, bounds = text_bytes(pc.utf8_lower(pc.utf8_upper(spans)))
    return span_hashes(folded, bounds[:-1], bounds[1:])
