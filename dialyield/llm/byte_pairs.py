"""Byte-level BPE tokenizers loaded from rank files, for tokenizer-agnostic operators."""

import base64
import os
from pathlib import Path

import tiktoken
from pyspark import Broadcast

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex, applied before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def get_tokenizer_path(filename: str) -> str:
    """Resolve ``filename`` against the directory in the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of {filename}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the token-to-id mapping. Ids >= the vocabulary size are available for special tokens."""
    lines = Path(path or get_tokenizer_path(DEFAULT_RANKS)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a tokenizer with no special tokens, so input text cannot inject one."""
    return tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def get_worker_encoding(ranks_broadcast: Broadcast) -> tiktoken.Encoding:
    """Return the tokenizer for a broadcast ``{"ranks": ...}``, cached per Python worker."""
    cache = ranks_broadcast.value
    if "encoding" not in cache:
        cache["encoding"] = build_encoding(cache["ranks"])
    return cache["encoding"]
