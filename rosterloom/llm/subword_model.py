"""A text classifier that averages the embeddings of hashed subwords and applies a linear softmax.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (EACL 2017).
Probabilities are calibrated on a holdout set using temperature scaling, with a higher temperature
for shorter texts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property
from itertools import product

import numpy as np

from rosterloom.llm.arrays import Ragged

# Maximum subword length in characters. Word boundaries count as characters.
_MAX_SUBWORD_LENGTH = 4

# Number of characters hashed at a time, which bounds memory usage for long texts.
_WINDOW = 1 << 16

# An odd multiplier with well-distributed bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Maximum lengths of the excerpts sampled from each text so that the model learns short texts too.
_EXCERPT_CHARACTERS = (16, 64, 256)

_HOLDOUT_INTERVAL = 5
_MIN_HOLDOUT_SIZE = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and stochastic gradient descent (SGD) hyperparameters.

    For small training sets, ``epochs`` is increased to reach about ``min_steps`` updates.
    """

    bucket_bits: int = 17
    dimension: int = 16
    epochs: int = 3
    min_steps: int = 3_000
    learning_rate: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A classifier that scales logits by ``sharpness * n / (n + half_trust)`` for n subwords."""

    labels: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row of calibrated label probabilities per text, without truncating texts."""
        return self._calibrated(*self._logits(texts))

    def calibrate(self, texts: Sequence[str], label_ids: np.ndarray) -> SubwordModel:
        """Return a copy of the model with the temperature parameters that minimize log loss."""
        logits, counts = self._logits(texts)
        # As in Platt scaling, soft targets prevent overconfidence on a small, easy holdout set.
        targets = np.eye(len(self.labels))[label_ids] * len(texts) + 1

        def loss(model: SubwordModel) -> float:
            return -(targets * np.log(model._calibrated(logits, counts) + 1e-12)).sum()

        grid = product(np.geomspace(0.1, 20, 24), [0, *np.geomspace(4, 4096, 11)])
        return min(
            (replace(self, sharpness=a, half_trust=b) for a, b in grid), key=loss
        )

    @cached_property
    def _layers(self) -> tuple[np.ndarray, np.ndarray]:
        """The two linear layers, premultiplied when there are few labels to speed up averaging."""
        if len(self.labels) < self.embeddings.shape[1]:
            return self.embeddings @ self.weights, np.eye(len(self.labels))
        return self.embeddings, self.weights

    def _logits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        table, head = self._layers
        sums = np.zeros((len(texts), table.shape[1]))
        counts = np.zeros((len(texts), 1))
        for buckets in _hash_subwords(texts, len(table).bit_length() - 1):
            sums += Ragged(table.take(buckets.values, axis=0), buckets.offsets).sums()
            counts[:, 0] += buckets.lengths
        return sums / np.maximum(counts, 1) @ head, counts

    def _calibrated(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * self.sharpness * counts / np.maximum(counts + self.half_trust, 1)
        )


def train(
    texts: Sequence[str], labels: Sequence[str], config: TrainingConfig
) -> SubwordModel:
    """Fit a model, holding out every fifth text per label for calibration if there are enough."""
    rng = np.random.default_rng(config.seed)
    label_names, label_ids = np.unique(np.array(labels, object), return_inverse=True)
    is_holdout = np.zeros(len(texts), bool)
    for label_id in range(len(label_names)):
        indices = np.flatnonzero(label_ids == label_id)
        is_holdout[indices[_HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL]] = True
    is_holdout &= is_holdout.sum() >= _MIN_HOLDOUT_SIZE

    def build_examples(mask: np.ndarray) -> tuple[list[str], np.ndarray]:
        variants = (
            _augment_with_excerpts(texts[index], rng) for index in np.flatnonzero(mask)
        )
        augmented_texts = [variant for group in variants for variant in group]
        return augmented_texts, np.repeat(label_ids[mask], len(_EXCERPT_CHARACTERS) + 1)

    # Subwords not seen in training keep a zero embedding, which lowers the confidence.
    embeddings = np.zeros((1 << config.bucket_bits, config.dimension), np.float32)
    weights = rng.normal(size=(config.dimension, len(label_names))).astype(np.float32)
    model = SubwordModel(tuple(label_names), embeddings, weights)
    _run_sgd(model, *build_examples(~is_holdout), config, rng)
    return model.calibrate(*build_examples(is_holdout)) if is_holdout.any() else model


def _run_sgd(
    model: SubwordModel,
    texts: Sequence[str],
    label_ids: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Update the model in place, one example at a time, decaying the learning rate to zero."""
    bags = [_bag_of_subwords(text, config.bucket_bits) for text in texts]
    epochs = max(config.epochs, config.min_steps // max(len(bags), 1))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    learning_rates = np.linspace(config.learning_rate, 0, len(order), endpoint=False)
    for index, learning_rate in zip(order.tolist(), learning_rates.tolist()):
        buckets, frequencies = bags[index]
        embeddings = model.embeddings[buckets]
        hidden = frequencies @ embeddings
        step = -learning_rate * _softmax(hidden @ model.weights)
        step[label_ids[index]] += learning_rate
        model.embeddings[buckets] = embeddings + np.outer(
            frequencies, model.weights @ step
        )
        model.weights[:] += np.outer(hidden, step) / config.dimension


def _augment_with_excerpts(text: str, rng: np.random.Generator) -> list[str]:
    excerpts = []
    for max_length in _EXCERPT_CHARACTERS:
        length = rng.integers(max_length // 4, max_length)
        start = rng.integers(max(len(text) - length, 0) + 1)
        excerpts.append(text[start : start + length])
    return [text, *excerpts]


def _bag_of_subwords(text: str, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct subword hash buckets of a text and their relative frequencies."""
    all_buckets = np.concatenate(
        [buckets.values for buckets in _hash_subwords([text], bucket_bits)]
    )
    buckets, counts = np.unique(all_buckets, return_counts=True)
    return buckets, (counts / max(len(all_buckets), 1)).astype(np.float32)


def _hash_subwords(texts: Sequence[str], bucket_bits: int) -> Iterator[Ragged]:
    """Yield the hash buckets of all subwords in chunks, each with one row per text."""
    joined = " " + " ".join(texts) + " " * _MAX_SUBWORD_LENGTH
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    for start in range(0, offsets[-1], _WINDOW):
        size = min(_WINDOW, offsets[-1] - start)
        window = joined[start : start + size + _MAX_SUBWORD_LENGTH].encode("utf-32-le")
        codes = _build_lowercase_table().take(np.frombuffer(window, "<u4"))
        in_word = codes > 0
        hashes = np.ones(size, np.uint32)
        for last in range(_MAX_SUBWORD_LENGTH):
            hashes = (
                (hashes ^ (hashes >> 15)) + codes[last : last + size]
            ) * _HASH_MULTIPLIER
            # Only the first and the last character of a subword may be a word boundary.
            if last < 2:
                is_valid = in_word[:size] | in_word[last : last + size]
            else:
                is_valid &= in_word[last - 1 : last - 1 + size]
            positions = np.flatnonzero(is_valid)
            buckets = hashes[positions] >> (32 - bucket_bits)
            yield Ragged(buckets, positions.searchsorted(offsets - start))


@cache
def _build_lowercase_table() -> np.ndarray:
    """Map letters and marks to their lowercase code points, and all other code points to zero."""
    chars = map(chr, range(sys.maxunicode + 1))
    codes = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0 for c in chars
    )
    return np.fromiter(codes, np.uint32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
