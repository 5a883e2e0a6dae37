"""A keyed permutation of 0 to n - 1 that works for any n without a lookup table."""

import hashlib

import numpy as np

from dialyield.llm.text_arrays import mix64

_ROUNDS = 8


def permute(
    values: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Map each value through the permutation of ``range(size)`` determined by ``key``.

    A balanced Feistel network permutes the range up to the next power of four. Out-of-range results
    are permuted again (cycle-walking; Black and Rogaway, 2002), under four times on average.
    """
    result = np.array(values, np.int64).view(np.uint64)
    if (result >= size).any():
        raise ValueError(f"Values must be from 0 to {size - 1}")
    half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
    )
    pending = np.arange(len(result))
    while len(pending):
        left = result[pending] >> half_bits
        right = result[pending] & mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        result[pending] = (right << half_bits) | left
        pending = pending[result[pending] >= size]
    return result.view(np.int64)
