"""SentencePiece BPE encoding using a table of each prefix's last token. Runs on executors.

A sequence of pieces is the BPE encoding if and only if every adjacent pair is compatible, meaning
that encoding the pair's text alone yields that pair. Each prefix therefore has exactly one possible
last piece: the one that ends there and is compatible with the preceding last piece. An Aho-Corasick
automaton lists the pieces ending at each position, the table stores the compatible one, and the ids
are recovered by backtracking. Running time is linear in the text length.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

_NO_MERGE_RANK = math.inf
_MAX_CACHED_PAIRS = 1 << 19


@dataclass(frozen=True)
class _MergeHistory:
    """A piece's merge steps: the rank of each merge, and the first and last symbols before it."""

    ranks: list[float]
    firsts: list[str]
    lasts: list[str]


class PrefixTable:
    """Encodes normalised text. Merges apply in ascending ``ranks`` order, leftmost first on ties."""

    def __init__(
        self,
        ids: Mapping[str, int],
        ranks: Mapping[str, float],
        byte_ids: Sequence[int],
    ) -> None:
        self._ids = ids
        self._ranks = ranks
        self._byte_ids = byte_ids
        self._pieces = {piece_id: piece for piece, piece_id in ids.items()}
        self._histories: dict[int, _MergeHistory | None] = {}
        self._known_pairs: dict[int, bool] = {}
        # An unused id is the sentinel for the empty prefix.
        self._nothing = max(self._pieces) + 1
        self._automaton = ahocorasick.Automaton()
        for piece, piece_id in ids.items():
            self._automaton.add_word(
                piece, (piece_id, len(piece) - 1, piece_id * (self._nothing + 1))
            )
        self._automaton.make_automaton()

    def encode(self, chunk: str) -> list[int]:
        """Encode a run of in-vocabulary characters, or one unknown character via byte fallback."""
        if chunk[0] not in self._ids:
            return [self._byte_ids[byte] for byte in chunk.encode()]
        pair_cache = self._known_pairs
        last_ids, resolved_end = [self._nothing], -1
        for end, (piece_id, lookback, key_base) in self._automaton.iter(chunk):
            if end > resolved_end:
                prev_id = last_ids[end - lookback]
                is_compatible = pair_cache.get(key_base + prev_id)
                if is_compatible is None:
                    if len(pair_cache) >= _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_compatible = pair_cache[key_base + prev_id] = self._compatible(
                        prev_id, piece_id
                    )
                if is_compatible:
                    last_ids.append(piece_id)
                    resolved_end = end
        ids, end, pieces = [], len(chunk), self._pieces
        while end:
            ids.append(piece_id := last_ids[end])
            end -= len(pieces[piece_id])
        ids.reverse()
        return ids

    def _compatible(self, prev_id: int, piece_id: int) -> bool:
        """Replay both pieces' merges in order, checking that no cross-boundary merge comes first."""
        right = self._history(piece_id)
        if right is None or prev_id == self._nothing:
            return right is not None
        left, i, j = self._history(prev_id), 0, 0
        while True:
            boundary_rank = self._ranks.get(
                left.lasts[i] + right.firsts[j], _NO_MERGE_RANK
            )
            left_rank = left.ranks[i]
            right_rank = right.ranks[j]
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                j += 1
            elif left_rank < _NO_MERGE_RANK:
                i += 1
            else:
                return True

    def _history(self, piece_id: int) -> _MergeHistory | None:
        """Return a piece's merge history, or None if BPE cannot reach it and so never emits it."""
        if piece_id not in self._histories:
            symbols = list(self._pieces[piece_id])
            history = _MergeHistory([], [], [])
            while True:
                pairs = enumerate(zip(symbols, symbols[1:]))
                merges = (
                    (self._ranks.get(a + b, _NO_MERGE_RANK), pos)
                    for pos, (a, b) in pairs
                )
                rank, pos = min(merges, default=(_NO_MERGE_RANK, 0))
                history.ranks.append(rank)
                history.firsts.append(symbols[0])
                history.lasts.append(symbols[-1])
                if rank == _NO_MERGE_RANK:
                    break
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._histories[piece_id] = history if len(symbols) == 1 else None
        return self._histories[piece_id]
