"""A character-level CNN that classifies candidate secrets using their context.

Each character is embedded together with its region: before, inside or after the candidate. A single
convolution is max-pooled over each region and mean-pooled over the candidate, and a hidden layer
maps the result to a logit. A long candidate is split into chunks and scored by its highest logit.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.arrays import sigmoid

BEFORE_CHARS, PIECE_CHARS, AFTER_CHARS = 20, 40, 8
EMBEDDING, KERNEL, FILTERS, HIDDEN = 10, 5, 24, 24
BATCH_SIZE = 64
EPOCHS = 5
LEARNING_RATE = 0.01

_INPUT_WIDTH = BEFORE_CHARS + PIECE_CHARS + AFTER_CHARS
_BEFORE = slice(BEFORE_CHARS)
_INSIDE = slice(BEFORE_CHARS, BEFORE_CHARS + PIECE_CHARS)
_POOLING_REGIONS = _BEFORE, _INSIDE, slice(_INSIDE.stop, _INPUT_WIDTH)
# Code 0 is padding, and non-ASCII characters are encoded as "?".
_VOCAB_SIZE = 128

Weights = dict[str, np.ndarray]


class Candidate(NamedTuple):
    """A potential secret and its surrounding context."""

    before: str
    value: str
    after: str


@dataclass(frozen=True)
class SecretModel:
    """A trained secret classifier with its calibration parameters and probability threshold.

    ``recall`` and ``precision`` are measured on the calibration set.
    """

    weights: Weights
    slope: float
    offset: float
    threshold: float
    recall: float
    precision: float

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        return sigmoid(
            self.slope * _predict_logits(self.weights, candidates) + self.offset
        )


def fit_network(
    candidates: Sequence[Candidate], labels: Sequence[bool], min_recall: float
) -> SecretModel:
    """Train on about 75% of the candidate values and calibrate on the remaining holdout set.

    The threshold is 0.5, lowered if necessary to reach ``min_recall`` on the holdout set.
    """
    labels = np.array(labels, bool)
    is_holdout = np.array(
        [crc32(candidate.value.encode()) % 4 == 0 for candidate in candidates], bool
    )
    if len({*labels[is_holdout]}) < 2 or len({*labels[~is_holdout]}) < 2:
        raise ValueError("too few examples of secrets or of harmless strings")
    codes, candidate_indices = encode(
        [candidates[i] for i in np.flatnonzero(~is_holdout)]
    )
    weights = _train(codes, labels[~is_holdout][candidate_indices])

    y_true = labels[is_holdout]
    logits = _predict_logits(
        weights, [candidates[i] for i in np.flatnonzero(is_holdout)]
    )
    slope, offset = _fit_platt_scaling(logits, y_true)
    probabilities = sigmoid(slope * logits + offset)
    threshold = min(
        np.quantile(probabilities[y_true], 1 - min_recall, method="lower"), 0.5
    )
    y_pred = probabilities >= threshold
    operating_point = threshold, y_pred[y_true].mean(), y_true[y_pred].mean()
    return SecretModel(weights, slope, offset, *map(float, operating_point))


def encode(candidates: Sequence[Candidate]) -> tuple[np.ndarray, np.ndarray]:
    """Split candidates into chunks and return each chunk's character codes and candidate index."""
    chunks, candidate_indices = [], []
    for i, (before, value, after) in enumerate(candidates):
        before = before[-BEFORE_CHARS:].rjust(BEFORE_CHARS, "\0")
        after = after[:AFTER_CHARS].ljust(AFTER_CHARS, "\0")
        last_start = max(len(value) - PIECE_CHARS, 0)
        for start in (*range(0, last_start, PIECE_CHARS), last_start):
            inside = value[start : start + PIECE_CHARS].ljust(PIECE_CHARS, "\0")
            chunks.append(before + inside + after)
            candidate_indices.append(i)
    codes = np.frombuffer("".join(chunks).encode("ascii", "replace"), np.uint8)
    return codes.reshape(-1, _INPUT_WIDTH), np.array(candidate_indices, np.int64)


def initialize_weights(rng: np.random.Generator) -> Weights:
    """Return random initial weights, with character embeddings clustered by character class."""

    def init_layer(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

    char_classes = [
        (c.isdigit(), c.isupper(), c.islower(), c.isspace())
        for c in map(chr, range(_VOCAB_SIZE))
    ]
    char_embeddings = rng.normal(0, 0.2, (_VOCAB_SIZE, EMBEDDING))
    char_embeddings[:, :4] += char_classes
    weights = {
        "characters": char_embeddings,
        "zones": rng.normal(0, 0.2, (len(_POOLING_REGIONS), EMBEDDING)),
        "filters": init_layer(KERNEL * EMBEDDING, FILTERS),
        "filter_bias": np.zeros(FILTERS),
        "hidden": init_layer((len(_POOLING_REGIONS) + 1) * FILTERS, HIDDEN),
        "hidden_bias": np.zeros(HIDDEN),
        "output": init_layer(HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """The network's activations and output ``logits`` for a batch of chunks."""

    def __init__(self, weights: Weights, codes: np.ndarray):
        self._weights, self._codes = weights, codes
        embedded = weights["characters"][codes]
        for region, region_embedding in zip(_POOLING_REGIONS, weights["zones"]):
            embedded[:, region] += region_embedding
        padded = np.pad(embedded, [(0, 0), (KERNEL // 2, KERNEL // 2), (0, 0)])
        windows = sliding_window_view(padded, (KERNEL, EMBEDDING), axis=(1, 2))
        self._windows = windows.reshape(-1, KERNEL * EMBEDDING)
        feature_maps = np.maximum(
            self._windows @ weights["filters"] + weights["filter_bias"], 0
        )
        self._maps = feature_maps.reshape(len(codes), _INPUT_WIDTH, FILTERS)
        max_pooled = [self._maps[:, region].max(axis=1) for region in _POOLING_REGIONS]
        self._pooled = np.hstack([*max_pooled, self._maps[:, _INSIDE].mean(axis=1)])
        self._hidden = np.maximum(
            self._pooled @ weights["hidden"] + weights["hidden_bias"], 0
        )
        self.logits = self._hidden @ weights["output"] + weights["output_bias"]

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean log loss with respect to each weight."""
        weights, batch_size = self._weights, len(labels)
        d_logits = (sigmoid(self.logits) - labels) / batch_size
        d_hidden = np.outer(d_logits, weights["output"]) * (self._hidden > 0)
        *d_max_pools, d_mean_pool = np.hsplit(
            d_hidden @ weights["hidden"].T, len(_POOLING_REGIONS) + 1
        )
        d_maps = np.zeros_like(self._maps)
        for region, d_max_pool in zip(_POOLING_REGIONS, d_max_pools):
            max_indices = self._maps[:, region].argmax(axis=1, keepdims=True)
            np.put_along_axis(
                d_maps[:, region], max_indices, d_max_pool[:, None], axis=1
            )
        d_maps[:, _INSIDE] += d_mean_pool[:, None] / PIECE_CHARS
        d_maps = (d_maps * (self._maps > 0)).reshape(-1, FILTERS)
        d_windows = (d_maps @ weights["filters"].T).reshape(
            batch_size, _INPUT_WIDTH, KERNEL, EMBEDDING
        )
        d_padded = np.zeros(
            (batch_size, _INPUT_WIDTH + KERNEL - 1, EMBEDDING), d_windows.dtype
        )
        for shift in range(KERNEL):
            d_padded[:, shift : shift + _INPUT_WIDTH] += d_windows[:, :, shift]
        d_embedded = d_padded[:, KERNEL // 2 : KERNEL // 2 + _INPUT_WIDTH]
        d_char_embeddings = [
            np.bincount(self._codes.ravel(), d_embedded[..., dim].ravel(), _VOCAB_SIZE)
            for dim in range(EMBEDDING)
        ]
        return {
            "characters": np.column_stack(d_char_embeddings),
            "zones": np.array(
                [d_embedded[:, region].sum(axis=(0, 1)) for region in _POOLING_REGIONS]
            ),
            "filters": self._windows.T @ d_maps,
            "filter_bias": d_maps.sum(axis=0),
            "hidden": self._pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": self._hidden.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }


def _predict_logits(weights: Weights, candidates: Sequence[Candidate]) -> np.ndarray:
    codes, candidate_indices = encode(candidates)
    max_logits = np.full(len(candidates), -np.inf)
    for start in range(0, len(codes), BATCH_SIZE):
        batch = slice(start, start + BATCH_SIZE)
        np.maximum.at(
            max_logits,
            candidate_indices[batch],
            ForwardPass(weights, codes[batch]).logits,
        )
    return max_logits


def _train(codes: np.ndarray, labels: np.ndarray) -> Weights:
    """Train with Adam on shuffled mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(0)
    weights = initialize_weights(rng)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    shuffled_indices = np.concatenate(
        [rng.permutation(len(codes)) for _ in range(EPOCHS)]
    )
    batches = np.array_split(
        shuffled_indices, max(len(shuffled_indices) // BATCH_SIZE, 1)
    )
    for step, batch in enumerate(batches, 1):
        learning_rate = LEARNING_RATE * (1 - (step - 1) / len(batches))
        for name, gradient in (
            ForwardPass(weights, codes[batch]).gradients(labels[batch]).items()
        ):
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
            denominator = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= (
                learning_rate * first_moment[name] / (1 - 0.9**step) / denominator
            )
    return weights


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that calibrate logits into probabilities (Platt, 1999)."""
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design = np.stack([logits, np.ones_like(logits)])
    coefficients = np.zeros(2)
    for _ in range(30):
        predicted = sigmoid(coefficients @ design)
        hessian = (design * predicted * (1 - predicted)) @ design.T + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design @ (predicted - targets))
    return float(coefficients[0]), float(coefficients[1])
