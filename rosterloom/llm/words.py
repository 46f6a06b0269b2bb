"""Vectorized 64-bit hashing of tokens and n-grams, with no per-token Python loop."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterloom.llm.arrays import Ragged, mix64, concat_ranges

# An odd constant with well-distributed bits.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

# Lookup tables marking which UTF-8 byte values are part of a token.
_NON_WHITESPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def tokenize_on_whitespace(texts: pa.Array) -> Ragged:
    """Lowercase A-Z, split on ASCII whitespace and hash each token. Nulls yield no tokens."""
    return _hash_words(pc.ascii_lower(texts), _NON_WHITESPACE_MASK)


def tokenize_alphanumeric(texts: pa.Array) -> Ragged:
    """Lowercase the texts and hash each run of Unicode letters and digits. Nulls yield no tokens.

    In scripts written without spaces, each character is a separate token.
    """
    unspaced_scripts = (
        r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
    )
    non_ascii_separators = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
    segmented = pc.replace_substring_regex(
        texts, f"{non_ascii_separators}|({unspaced_scripts})", r" \1 "
    )
    return _hash_words(pc.utf8_lower(segmented), _ALPHANUMERIC_MASK)


def hash_ngrams(tokens: Ragged, ngram_size: int) -> Ragged:
    """Hash every n-gram of ``ngram_size`` tokens. Shorter sequences yield no hashes."""
    num_windows = max(len(tokens.values) - ngram_size + 1, 0)
    hashes = tokens.values[:num_windows].copy()
    for offset in range(1, ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += tokens.values[offset : offset + num_windows]
    ngram_counts = np.maximum(tokens.lengths - ngram_size + 1, 0)
    return Ragged.of_lengths(
        hashes[concat_ranges(tokens.starts, ngram_counts)], ngram_counts
    )


def hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span of ``data`` defined by ``starts`` and ``sizes``."""
    # Read each span in 8-byte blocks. The left shift discards bytes past the end of the span.
    block_counts = (sizes + 7) >> 3
    block_offsets = concat_ranges(0, block_counts) << 3
    remaining_bytes = np.repeat(sizes, block_counts) - block_offsets
    int64_view = np.ndarray(len(data), "<i8", data + bytes(8), strides=1)
    blocks = int64_view[np.repeat(starts, block_counts) + block_offsets]
    blocks <<= np.maximum(8 - remaining_bytes, 0) << 3
    return Ragged.of_lengths(
        mix64(blocks + remaining_bytes * _HASH_MULTIPLIER), block_counts
    ).sums()


def _hash_words(texts: pa.Array, token_mask: bytes) -> Ragged:
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = b" ".join([*encoded, b""])
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(token_mask), bool), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return Ragged(
        hash_spans(data, starts, ends - starts), np.searchsorted(starts, text_offsets)
    )
