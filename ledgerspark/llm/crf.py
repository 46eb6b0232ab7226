"""A linear-chain conditional random field (Lafferty et al., 2001), vectorized over batches of sequences.

Emission scores have one row per token and one column per label. The last row of a transition matrix holds the
start score of each label.
"""

import itertools

import numpy as np

from ledgerspark.llm.words import counts_to_offsets


class PackedSequences:
    """A batch of sequences packed in time-major order, longest first, without padding.

    ``order`` indexes the first token of every sequence, then the second, and so on. ``slices`` holds each time step's
    range in ``order``; the sequences still active at a step are always a prefix of those at the previous step.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = counts_to_offsets(batch_sizes)
        steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self.order = starts[np.arange(len(steps)) - step_offsets[steps]] + steps
        self.slices = [
            slice(start, stop)
            for start, stop in itertools.pairwise(step_offsets.tolist())
        ]

    def pairs(self) -> list[tuple[slice, slice]]:
        """Return aligned (previous tokens, current tokens) slices for every time step after the first."""
        return [
            (slice(prev_step.start, prev_step.start + step.stop - step.start), step)
            for prev_step, step in itertools.pairwise(self.slices)
        ]


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each token's label on the highest-scoring path. ``offsets`` marks the sequence boundaries."""
    if not len(emissions):
        return np.zeros(0, np.int64)
    packed = PackedSequences(offsets)
    step_pairs = packed.pairs()
    label_transitions = transitions[:-1]
    best_scores = np.ascontiguousarray(emissions[packed.order].T)
    best_scores[:, packed.slices[0]] += transitions[-1][:, None]
    for prev_step, step in step_pairs:
        # Subtract the maximum to keep the sums small enough for single precision at any sequence length.
        prev_scores = best_scores[:, prev_step] - best_scores[:, prev_step].max(axis=0)
        best_scores[:, step] += (
            prev_scores[:, None, :] + label_transitions[:, :, None]
        ).max(axis=0)

    path = best_scores.argmax(axis=0)
    for prev_step, step in reversed(step_pairs):
        path[prev_step] = (
            best_scores[:, prev_step] + label_transitions[:, path[step]]
        ).argmax(axis=0)
    labels = np.empty_like(path)
    labels[packed.order] = path
    return labels


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, packed: PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))[
        packed.order
    ]
    exp_transitions = np.exp(transitions[:-1])
    first_step = packed.slices[0]
    forward = np.empty_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    counts = np.zeros_like(transitions)
    forward[first_step] = _normalise_rows(
        exp_emissions[first_step] * np.exp(transitions[-1])
    )
    for prev_step, step in packed.pairs():
        forward[step] = _normalise_rows(
            forward[prev_step] @ exp_transitions * exp_emissions[step]
        )
    for prev_step, step in reversed(packed.pairs()):
        weighted_backward = exp_emissions[step] * backward[step]
        backward[prev_step] = weighted_backward @ exp_transitions.T
        normalizer = (forward[prev_step] * backward[prev_step]).sum(
            axis=1, keepdims=True
        )
        backward[prev_step] /= normalizer
        counts[:-1] += (
            forward[prev_step].T @ (weighted_backward / normalizer) * exp_transitions
        )

    marginals = np.empty_like(exp_emissions)
    marginals[packed.order] = forward * backward
    counts[-1] = marginals[packed.order[first_step]].sum(axis=0)
    return marginals, counts


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    allowed: np.ndarray,
    epochs: int = 60,
    l2_penalty: float = 0.05,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by maximizing the L2-regularized log-likelihood with Adam.

    ``features`` has one row of feature indices per token. Transitions that are not ``allowed`` score ``-inf``.
    """
    packed = PackedSequences(offsets)
    label_count = allowed.shape[1]
    feature_count = features.max() + 1
    prev_labels = np.roll(labels, 1)
    prev_labels[offsets[:-1]] = label_count
    observed_counts = np.zeros(allowed.shape)
    np.add.at(observed_counts, (prev_labels, labels), 1)
    # Most tokens are plain words with identical features, so compute scores and gradients once per distinct row.
    rows, token_to_row = np.unique(features, axis=0, return_inverse=True)

    weights = np.zeros((feature_count + len(allowed), label_count))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for epoch in range(1, epochs + 1):
        transitions = np.where(allowed, weights[feature_count:], -np.inf)
        errors, expected_counts = forward_backward(
            weights[rows].sum(axis=1)[token_to_row], transitions, packed
        )
        errors[np.arange(len(labels)), labels] -= 1
        row_grads = (np.bincount(token_to_row, column) for column in errors.T)
        feature_grads = [
            np.bincount(rows.ravel(), np.repeat(column, rows.shape[1]))
            for column in row_grads
        ]
        gradient = (
            np.vstack([np.transpose(feature_grads), expected_counts - observed_counts])
            + l2_penalty * weights
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - (epoch - 1) / epochs)
        weights -= (
            learning_rate
            * first_moment
            / (1 - 0.8**epoch)
            / (np.sqrt(second_moment / (1 - 0.9**epoch)) + 1e-8)
        )
    return weights[:feature_count], np.where(allowed, weights[feature_count:], -np.inf)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
