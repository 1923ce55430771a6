"""A small neural network that predicts a masked symbol from its left and right context.

The context embeddings feed one hidden layer. The output is a two-level hierarchical softmax, over
groups and then over the members of one group, so a prediction costs 128 logits instead of 4,096.
"""

import math
from itertools import accumulate, pairwise

import numpy as np

N_GROUPS = 64
N_SYMBOLS = N_GROUPS * N_GROUPS
CONTEXT_RADIUS = 2

_EMBEDDING, _HIDDEN = 12, 24
_CONTEXT_OFFSETS = np.array([*range(-CONTEXT_RADIUS, 0), *range(1, CONTEXT_RADIUS + 1)])
_WEIGHT_SHAPES = (
    (N_SYMBOLS, _EMBEDDING),
    (2 * CONTEXT_RADIUS * _EMBEDDING, _HIDDEN),
    (_HIDDEN, N_GROUPS),
    (N_GROUPS, _HIDDEN, N_GROUPS),
)
_LAYER_OFFSETS = [0, *accumulate(map(math.prod, _WEIGHT_SHAPES))]
_EMBEDDING_PAIRS = np.arange(N_SYMBOLS * _EMBEDDING // 2).reshape(N_SYMBOLS, -1)

# Below this magnitude, exp(logit) neither underflows nor overflows in float32.
_MAX_LOGIT = 40


def _unpack_weights(flat: np.ndarray) -> list[np.ndarray]:
    """Return views of the embedding, hidden, group and member weights."""
    return [
        flat[start:end].reshape(shape)
        for (start, end), shape in zip(pairwise(_LAYER_OFFSETS), _WEIGHT_SHAPES)
    ]


def initialise_weights(counts: np.ndarray, seed: int) -> np.ndarray:
    """Return initial weights that predict the smoothed unigram distribution regardless of context."""
    weights = np.zeros(_LAYER_OFFSETS[-1], np.float32)
    rng = np.random.default_rng(seed)
    embeddings, hidden_weights, group_weights, member_weights = _unpack_weights(weights)
    embeddings[:] = rng.normal(0, 0.2, embeddings.shape)
    hidden_weights[:] = rng.normal(0, 0.2, hidden_weights.shape)
    smoothed = counts.reshape(N_GROUPS, N_GROUPS) + 1.0
    group_weights[-1] = np.log(smoothed.sum(axis=1) / smoothed.sum())
    member_weights[:, -1] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return weights


class ForwardPass:
    """A forward pass over the given ``positions`` of a sequence, each masked in its own context window."""

    def __init__(
        self, weights: np.ndarray, sequence: np.ndarray, positions: np.ndarray
    ):
        self.weights = weights
        embeddings, hidden_weights, group_weights, member_weights = _unpack_weights(
            weights
        )
        batch_size = len(positions)
        groups = (sequence.take(positions) // N_GROUPS).astype(np.uint8)
        self.positions = positions.take(np.argsort(groups, kind="stable"))
        self.context = sequence.take(
            self.positions + _CONTEXT_OFFSETS[:, None]
        ).T.ravel()
        self.inputs = embeddings.take(self.context, axis=0).reshape(batch_size, -1)
        self.hidden = np.tanh(self.inputs @ hidden_weights)
        # The last hidden unit is fixed at 1 and acts as the bias unit for both softmax levels.
        self.hidden[:, -1] = 1

        group_ranges = enumerate(pairwise([0, *np.bincount(groups).cumsum().tolist()]))
        self.runs = [
            (group, slice(start, end))
            for group, (start, end) in group_ranges
            if start < end
        ]
        self.odds = group_logits, member_logits = np.empty(
            (2, batch_size, N_GROUPS), np.float32
        )
        np.dot(self.hidden, group_weights, out=group_logits)
        for group, rows in self.runs:
            np.dot(self.hidden[rows], member_weights[group], out=member_logits[rows])
        if not -_MAX_LOGIT < self.odds.min() < self.odds.max() < _MAX_LOGIT:
            self.odds -= self.odds.max(axis=2, keepdims=True)

        targets = sequence.take(self.positions)
        self.truth = N_GROUPS * np.arange(2 * batch_size) + np.append(
            targets // N_GROUPS, targets & (N_GROUPS - 1)
        )
        target_logits = self.odds.take(self.truth)
        self.totals = np.exp(self.odds, out=self.odds).reshape(-1, N_GROUPS) @ np.ones(
            N_GROUPS, np.float32
        )
        self.log_probabilities = (
            (target_logits - np.log(self.totals)).reshape(2, -1).sum(axis=0)
        )

    def gradient(self) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood, in the same layout as the weights.

        This overwrites ``odds``, so call it only once. Softmax normalisation is applied on the hidden
        side, which has fewer dimensions than the output.
        """
        _, hidden_weights, group_weights, member_weights = _unpack_weights(self.weights)
        # Set the dtype explicitly: ``add.at`` is many times slower with an unpickled dtype.
        gradient = np.zeros(len(self.weights), np.float32)
        _, grad_hidden_weights, grad_group_weights, grad_member_weights = (
            _unpack_weights(gradient)
        )
        self.odds.ravel()[self.truth] -= self.totals
        group_errors, member_errors = self.odds
        scales = (1 / self.totals).repeat(_HIDDEN).reshape(2, -1, _HIDDEN)
        scaled_group_inputs, scaled_member_inputs = self.hidden * scales
        hidden_grads = group_hidden_grad, member_hidden_grad = np.empty_like(scales)

        np.dot(scaled_group_inputs.T, group_errors, out=grad_group_weights)
        np.dot(group_errors, group_weights.T, out=group_hidden_grad)
        for group, rows in self.runs:
            errors = member_errors[rows]
            np.dot(scaled_member_inputs[rows].T, errors, out=grad_member_weights[group])
            np.dot(errors, member_weights[group].T, out=member_hidden_grad[rows])
        hidden_grads *= scales
        grad_preactivation = (group_hidden_grad + member_hidden_grad) * (
            1 - self.hidden**2
        )
        np.dot(self.inputs.T, grad_preactivation, out=grad_hidden_weights)

        # View the embedding gradients as complex64 to scatter-add two floats at a time.
        pair_indices = _EMBEDDING_PAIRS.take(self.context, axis=0).ravel()
        np.add.at(
            gradient.view(np.complex64),
            pair_indices,
            (grad_preactivation @ hidden_weights.T).view(np.complex64).ravel(),
        )
        return gradient
