"""Cumulative-link (proportional odds) regression on sparse binary features.

A row's score is the sum of its feature weights, and ``P(level > k)`` is
``sigmoid(score - cutpoints[k])``. All levels share the weights, and the cutpoints are increasing.
"""

import numpy as np

from hashpulse.llm.texts import Lists

NUM_ITERATIONS = 150
LEARNING_RATE = 0.25
# Decay rates for the gradient's first and second moment estimates (beta1 and beta2 in Adam).
MOMENTUM, MEMORY = 0.8, 0.95


def tail_probabilities(scores: np.ndarray, cutpoints: np.ndarray) -> np.ndarray:
    """Return ``P(level >= k)`` in column ``k``: 1 at the lowest level, 0 past the highest."""
    logits = scores[:, None] - np.concatenate([[-np.inf], cutpoints, [np.inf]])
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _spacing_to_cutpoints(spacing: np.ndarray) -> np.ndarray:
    """Build cutpoints from the first cutpoint and log increments, which keeps them ordered."""
    return np.cumsum(np.concatenate([spacing[:1], np.exp(spacing[1:])]))


def loss_gradient(
    features: Lists, levels: np.ndarray, weights: np.ndarray, spacing: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood gradient with respect to ``weights``, then ``spacing``."""
    tail_probs = tail_probabilities(
        features.looked_up(weights).sums(), _spacing_to_cutpoints(spacing)
    )
    rows = np.arange(len(levels))
    p_at_least = tail_probs[rows, levels]
    p_above = tail_probs[rows, levels + 1]
    score_grad = np.repeat(p_at_least + p_above - 1, features.sizes())
    likelihood = np.maximum(p_at_least - p_above, 1e-12)
    cutpoint_grad = np.bincount(
        levels, p_at_least * (1 - p_at_least) / likelihood, len(spacing) + 1
    )[1:]
    cutpoint_grad -= np.bincount(
        levels, p_above * (1 - p_above) / likelihood, len(spacing) + 1
    )[:-1]
    spacing_grad = np.cumsum(cutpoint_grad[::-1])[::-1] * np.concatenate(
        [[1], np.exp(spacing[1:])]
    )
    return np.concatenate(
        [np.bincount(features.values, score_grad, len(weights)), spacing_grad]
    )


def fit_cumulative_link(
    features: Lists, levels: np.ndarray, n_features: int, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return its weights and cutpoints.

    ``levels`` must be contiguous from 0 and contain at least two distinct values. Each adaptive
    gradient step is followed by L1 soft thresholding, so the many uninformative features keep a
    weight of 0 and long texts don't accumulate noise.
    """
    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    cutpoints = np.log(cdf / (1 - cdf))
    params = np.concatenate(
        [np.zeros(n_features), cutpoints[:1], np.log(np.diff(cutpoints))]
    )
    penalties = l1_penalty * (np.arange(len(params)) < n_features)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(NUM_ITERATIONS):
        gradient = loss_gradient(
            features, levels, params[:n_features], params[n_features:]
        )
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - MEMORY) * (gradient**2 - second_moment)
        rms = np.sqrt(second_moment / (1 - MEMORY ** (step + 1))) + 1e-9
        step_size = LEARNING_RATE * (1 - step / NUM_ITERATIONS) / rms
        params -= step_size * first_moment
        params = np.sign(params) * np.maximum(np.abs(params) - step_size * penalties, 0)
    return params[:n_features], _spacing_to_cutpoints(params[n_features:])
