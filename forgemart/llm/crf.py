"""A linear-chain conditional random field that tags each token as inside or outside a span.

A tag sequence's score is the sum of its inside tokens' emissions, plus a coupling weight for each
adjacent pair of inside tokens. With two tags, this is as expressive as a full transition matrix.
Sequences are concatenated in flat arrays; ``has_prev`` is false at the first token of each.
"""

from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-12


class Posterior(NamedTuple):
    inside: np.ndarray
    # Pairwise marginal probability that a token and its predecessor are both inside.
    inside_pair: np.ndarray
    log_partition: float


class Weights(NamedTuple):
    # One weight per feature, plus a trailing zero for feature index -1 (no feature).
    features: np.ndarray
    bias: float
    coupling: float

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return each word's emission score, given one column of feature indices per word."""
        return self.features[features].sum(axis=0) + self.bias


def forward_backward(
    emissions: np.ndarray, has_prev: np.ndarray, coupling: float
) -> Posterior:
    odds = np.exp(emissions)
    edge_potentials = np.where(has_prev, np.exp(coupling), 1.0)
    forward = odds * _compute_messages(odds, edge_potentials[1:])
    posterior_odds = (
        forward * _compute_messages(odds[::-1], edge_potentials[:0:-1])[::-1]
    )
    inside = posterior_odds / (1 + posterior_odds)
    prev_odds = np.roll(forward, 1) * edge_potentials * has_prev
    return Posterior(
        inside, inside * prev_odds / (1 + prev_odds), np.log1p(forward).sum()
    )


def _compute_messages(odds: np.ndarray, edge_potentials: np.ndarray) -> np.ndarray:
    """Return the factor by which all preceding tokens scale each token's odds of being inside.

    All messages are updated in parallel until convergence. This matches a sequential pass, and
    since the recurrence is a contraction, it takes only a few iterations at any sequence length.
    """
    messages = np.ones(len(odds))
    while True:
        prev_odds = odds[:-1] * messages[:-1]
        updated = (1 + edge_potentials * prev_odds) / (1 + prev_odds)
        max_change = np.abs(updated / messages[1:] - 1).max(initial=0)
        messages[1:] = updated
        if not max_change > TOLERANCE:
            return messages


def fit(
    features: np.ndarray,
    n_features: int,
    word_ids: np.ndarray,
    has_prev: np.ndarray,
    tags: np.ndarray,
    penalty: float = 0.1,
    tolerance: float = 1e-3,
) -> Weights:
    """Maximize the L2-regularized log-likelihood of ``tags`` with resilient propagation (Rprop).

    Token t is word ``word_ids[t]``, with feature indices ``features[:, word_ids[t]]``.
    Training stops when the relative loss improvement over ten steps falls below ``tolerance``.
    """
    n_inside_pairs = (tags & np.roll(tags, 1) & has_prev).sum()
    params = np.zeros(n_features + 2)
    step_sizes = np.full(len(params), 0.3)
    prev_signs = np.zeros(len(params))
    losses = []
    while len(losses) < 20 or min(losses[-10:]) < (1 - tolerance) * min(losses[:-10]):
        weights = Weights(np.append(params[:-2], 0), *params[-2:])
        emissions = weights.emissions(features)[word_ids]
        posterior = forward_backward(emissions, has_prev, weights.coupling)
        score = emissions[tags].sum() + weights.coupling * n_inside_pairs
        losses.append(posterior.log_partition - score + penalty / 2 * params @ params)

        residuals = np.bincount(word_ids, posterior.inside - tags, features.shape[1])
        feature_gradient = sum(
            np.bincount(row + 1, residuals, n_features + 1) for row in features
        )[1:]
        gradient = np.append(
            feature_gradient,
            [residuals.sum(), posterior.inside_pair.sum() - n_inside_pairs],
        )
        signs = np.sign(gradient + penalty * params)
        sign_changed = signs * prev_signs < 0
        step_sizes = np.minimum(
            step_sizes * np.where(sign_changed, 0.5, 1 + 0.2 * np.abs(prev_signs)), 1.0
        )
        prev_signs = np.where(sign_changed, 0, signs)
        params = params - step_sizes * prev_signs
    return weights
