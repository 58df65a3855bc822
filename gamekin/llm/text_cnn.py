"""A convolutional text classifier in numpy (Kim, "Convolutional neural networks for sentence
classification", 2014): hashed word embeddings, filters of several widths, and max pooling.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from gamekin.llm.words import Words, counts_to_offsets, expand_group_indices, mix64

_SLOT_BITS = 23
# Number of windows convolved at a time, regardless of text length.
_BLOCK_WINDOWS = 16_384
# Slot for the padding between texts. Its embedding is zero, as for out-of-vocabulary words.
_PADDING = 0
# Pseudo-count that smooths each slot's log-odds towards the overall positive rate.
_PRIOR_TEXTS = 10
# Adam's epsilon. Smaller gradients are not scaled up, so uninformative words get small updates.
_MIN_GRADIENT = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters.

    A word's embedding is the sum of the embeddings of its full hash and of the hash of its first
    `stem_bytes` bytes, so rare forms of a word share parameters. A hash gets an embedding if it
    occurs in at least `min_documents` training texts.
    """

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    stem_bytes: int = 5
    min_documents: int = 2
    batch_size: int = 32
    steps: int = 600
    learning_rate: float = 0.01
    word_dropout: float = 0.1
    embedding_decay: float = 0.3
    seed: int = 0


class Encoded(NamedTuple):
    """Concatenated texts, with two hash `slots` (word and stem) per position.

    `bounds` holds the text offsets. Each text starts with padding.
    """

    slots: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, training: TrainingConfig) -> "Encoded":
        """Split texts into lowercase alphanumeric tokens and hash them to slots."""
        words = Words.of(
            pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
        )
        pad_width = max(training.widths) - 1
        offsets = counts_to_offsets(pad_width + words.counts + 1)
        text_idx, positions = expand_group_indices(words.counts)
        slots = np.full((2, offsets[-1]), _PADDING, np.int32)
        hashes = np.stack([words.hashes(), mix64(words.hashes(training.stem_bytes))])
        slots[:, offsets[text_idx] + pad_width + positions] = hashes >> (
            64 - _SLOT_BITS
        )
        return cls(slots, offsets)

    def apart(self) -> list[np.ndarray]:
        """Split the slots into one array per text."""
        return np.split(self.slots, self.bounds[1:-1], axis=1)


class TextCnn(NamedTuple):
    """A trained model. Row n of `embeddings` corresponds to entry n of the sorted `slots`.

    All filters are zero-padded to the maximum filter width.
    """

    training: TrainingConfig
    slots: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def slot_rows(self) -> np.ndarray:
        """Build the slot-to-embedding-row lookup. It is large, so each task builds its own."""
        rows = np.zeros(1 << _SLOT_BITS, np.int32)
        rows[self.slots] = np.arange(len(self.slots))
        return rows

    def scores(self, texts: pa.Array, slot_rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        slots, offsets = Encoded.of(texts, self.training)
        windows = self.windows(slot_rows[slots])
        pooled = np.full((len(self.filters), len(texts)), -np.inf, np.float32)
        for start in range(0, len(windows), _BLOCK_WINDOWS):
            conv_out = self.filters @ windows[start : start + _BLOCK_WINDOWS].copy().T
            first_text = np.searchsorted(offsets, start, "right") - 1
            in_block = slice(
                first_text, np.searchsorted(offsets, start + conv_out.shape[1])
            )
            maxima = np.maximum.reduceat(
                conv_out, np.maximum(offsets[in_block] - start, 0), axis=1
            )
            pooled[:, in_block] = np.maximum(pooled[:, in_block], maxima)
        return self._head(pooled.T)[1]

    def windows(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings of the widest window starting at each position."""
        dimensions = self.training.dimensions
        width = max(self.training.widths)
        rows = np.pad(rows, ((0, 0), (0, width - 1)))
        embedded = self.embeddings.take(rows[0], axis=0) + self.embeddings.take(
            rows[1], axis=0
        )
        return sliding_window_view(embedded.ravel(), width * dimensions)[::dimensions]

    def gradients(self, batch: Encoded, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean log loss. `batch.slots` must hold embedding row indices."""
        windows, (n_filters, filter_size) = (
            self.windows(batch.slots),
            self.filters.shape,
        )
        conv_out = self.filters @ windows.copy().T
        max_idx = np.array(
            [a + conv_out[:, a:b].argmax(axis=1) for a, b in pairwise(batch.bounds)]
        )
        features, scores = self._head(conv_out[np.arange(n_filters), max_idx])
        d_logits = ((scores - labels) / len(labels)).astype(self.output.dtype)
        d_pooled = d_logits[:, None] * self.output * (features > 0)

        # Only words in the windows selected by max pooling receive a gradient.
        width = filter_size // self.training.dimensions
        rows = np.pad(batch.slots, ((0, 0), (0, width)))[
            :, max_idx[..., None] + np.arange(width)
        ]
        d_words = (d_pooled[..., None] * self.filters).reshape(*rows.shape[1:], -1)
        d_embeddings = np.zeros_like(self.embeddings)
        np.add.at(d_embeddings, rows, np.broadcast_to(d_words, (2, *d_words.shape)))
        d_embeddings[_PADDING] = 0
        d_filters = np.einsum(
            "bf,bft->ft", d_pooled, windows[max_idx]
        ) * _build_filter_masks(self.training)
        return [
            d_embeddings,
            d_filters,
            d_pooled.sum(axis=0),
            d_logits @ features,
            d_logits.sum(),
        ]

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = (features * self.output).sum(
            axis=1, dtype=np.float64
        ) + self.output_bias
        return features, 0.5 + 0.5 * np.tanh(logits / 2)


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    training: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Train a model with Adam on the slots of encoded texts and their binary labels.

    Unless both classes are present, the model predicts the smoothed positive rate for every text.
    With no examples at all, that rate is just under 0.5.
    """
    rng = np.random.default_rng(training.seed)
    model = _init_model(texts, labels, training, rng)
    if labels.all() or not labels.any():
        return model._replace(output=0 * model.output)
    slot_rows = model.slot_rows()
    params = (
        model.embeddings,
        model.filters,
        model.filter_bias,
        model.output,
        model.output_bias,
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, training.steps + 1):
        batch_idx = rng.integers(len(texts), size=training.batch_size)
        rows = slot_rows[np.hstack([texts[i] for i in batch_idx])]
        rows[:, rng.random(rows.shape[1]) < training.word_dropout] = _PADDING
        batch = Encoded(rows, counts_to_offsets([texts[i].shape[1] for i in batch_idx]))

        lr = training.learning_rate * min(1, 2 * (1 - step / training.steps))
        bias_corrected_lr = lr * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        model.embeddings[:] *= 1 - lr * training.embedding_decay
        for param, first_moment, second_moment, gradient in zip(
            params,
            first_moments,
            second_moments,
            model.gradients(batch, labels[batch_idx]),
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= (
                bias_corrected_lr
                * first_moment
                / (np.sqrt(second_moment) + _MIN_GRADIENT)
            )
    return model


def _init_model(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialize random weights, with embedding dimension 0 set from each slot's log-odds ratio.

    Max pooling only propagates gradients to the words it selects. Without this initialization, two
    informative words in a long text would rarely be selected, and the model would overfit.
    """
    slots, doc_freq = _holders(texts)
    n_pos, (pos_slots, pos_counts) = np.zeros(len(slots)), _holders(
        compress(texts, labels)
    )
    n_pos[np.searchsorted(slots, pos_slots)] = pos_counts
    prior = (labels.sum() + 0.9) / (len(labels) + 2)
    odds = (n_pos + _PRIOR_TEXTS * prior) / (
        doc_freq - n_pos + _PRIOR_TEXTS * (1 - prior)
    )
    bias = np.log(prior / (1 - prior))
    in_vocab = (doc_freq >= training.min_documents) | (slots == _PADDING)

    embeddings = rng.normal(0, 0.02, (in_vocab.sum(), training.dimensions))
    embeddings[:, 0] = np.maximum(np.log(odds) - bias, 0)[in_vocab] / 2
    embeddings[_PADDING] = 0
    masks = _build_filter_masks(training)
    filters = rng.normal(0, 0.1, masks.shape)
    filters[:, 0] += 0.5
    n_filters = len(filters)
    params = (
        embeddings,
        filters * masks,
        np.zeros(n_filters),
        np.full(n_filters, 0.1),
        [bias],
    )
    return TextCnn(
        training, slots[in_vocab], *(np.array(param, np.float32) for param in params)
    )


def _holders(texts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct slots, always including padding, and their document counts."""
    distinct = np.concatenate([[_PADDING], *map(np.unique, texts)], dtype=np.int32)
    return np.unique(distinct, return_counts=True)


def _build_filter_masks(training: TrainingConfig) -> np.ndarray:
    """Build a mask per filter that selects its own width within the widest window."""
    widths = np.repeat(training.widths, training.filters_per_width)
    return (
        np.arange(max(widths) * training.dimensions)
        < widths[:, None] * training.dimensions
    )
