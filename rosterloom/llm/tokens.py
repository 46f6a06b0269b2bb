"""Encode full texts as token ids, using a tokenizer file from the ``tokenizers`` library.

In Spark, token ids are stored as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rosterloom.llm.arrays import Ragged
from rosterloom.llm.words import hash_spans

ID_TYPE = np.dtype("<u4")

# Each Python worker caches token ids for this many bytes of distinct words, using about four
# times as much memory. Frequent words appear early, so the cache just stops growing once full.
CACHE_BYTES = 1 << 25

# Uncached words are encoded in batches of this size, each word followed by a rare separator word.
_WORDS_PER_TEXT = 64
_WORD_SEPARATOR = " \x01 "

# Split patterns that discard whitespace and never match across it.
_WORD_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON definition (a few megabytes) to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder(definition: str, remembered_bytes: int = CACHE_BYTES) -> Encoder:
    """Return the per-process encoder, which is reused across tasks to keep its cache warm."""
    return Encoder(definition, remembered_bytes)


class Encoder:
    """Encodes texts exactly as the tokenizer does without special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once and cached, which is several times faster on natural text.
    """

    def __init__(self, definition: str, remembered_bytes: int) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_word_by_word(json.loads(definition))
        self._remembered_bytes = remembered_bytes
        self._places = np.zeros(max(remembered_bytes // 4, 1), np.int32)
        self._words, self._ids = pa.array([""]), self._ask([""])

    @property
    def vocabulary_size(self) -> int:
        """The number of token ids, including added tokens."""
        return self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Return each text's token ids, appending ``end_id`` if given. Nulls count as empty."""
        texts = texts.fill_null("")
        ids = (
            self._encode_words(texts) if self._by_word else self._ask(texts.to_pylist())
        )
        if end_id is None:
            return ids
        return Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _encode_words(self, texts: pa.Array) -> Ragged:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return Ragged(ids.values, ids.offsets[words.offsets.to_numpy()])

    def _recall(self, words: pa.StringArray) -> Ragged:
        """Look up cached ids and encode cache misses, comparing words to detect hash collisions."""
        sizes = pc.binary_length(words).to_numpy().astype(np.int64)
        data = words.buffers()[2].to_pybytes()
        slots = hash_spans(data, np.cumsum(sizes) - sizes, sizes) % len(self._places)
        cache_indices = self._places[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(cache_indices), words))

        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        ids = self._ids.followed_by(self._ask_jointly(np.asarray(new_words).tolist()))
        if self._words.nbytes < self._remembered_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
            self._places[slots[misses]] = cache_indices[misses]
        return ids.take(cache_indices)

    def _ask_jointly(self, words: list[str]) -> Ragged:
        """Encode joined words and split on the separator id, or encode separately if ambiguous."""
        starts = range(0, len(words), _WORDS_PER_TEXT)
        texts = [
            _WORD_SEPARATOR.join(words[start : start + _WORDS_PER_TEXT])
            + _WORD_SEPARATOR
            for start in starts
        ]
        ids = self._ask(texts).values
        separator_ids = self._ask([_WORD_SEPARATOR]).values
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(ends) != len(words):
            return self._ask(words)
        return Ragged.of_lengths(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)

    def _ask(self, texts: list[str]) -> Ragged:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return Ragged.of_lengths(ids, np.fromiter(map(len, encodings), np.int64))


def _encodes_word_by_word(definition: dict) -> bool:
    """Return whether every tokenizer step is known to act within whitespace-delimited words."""

    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            definition[stage].get(steps_key, [definition[stage]])
            if definition[stage]
            else []
        )

    supported_normalizers = [
        *({"type": kind} for kind in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    ]
    supported_splitters = [
        {"type": "Whitespace"},
        {"type": "WhitespaceSplit"},
        *(
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            }
            for pattern in _WORD_PATTERNS
        ),
    ]
    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        all(
            step in supported_normalizers
            for step in get_steps("normalizer", "normalizers")
        )
        and first_step in supported_splitters
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            len(token["content"].split()) == 1 for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )
