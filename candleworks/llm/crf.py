"""A linear-chain conditional random field with two tags, inside and outside a span (Lafferty et al., 2001).

The score of a tag sequence is the sum of the bias and feature weights of each inside token, plus the transition weight
for each adjacent pair of inside tokens. Texts are concatenated into one chain, with no transitions across texts.
"""

from dataclasses import dataclass

import numpy as np

from candleworks.llm.fitting import minimize

FEATURE_BITS = 20


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    `features` holds indices below 2^20, with one row per template and one column per token. `is_first` marks the first
    token of each text.
    """

    weights: np.ndarray
    bias: float
    transition: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_first: np.ndarray,
        tags: np.ndarray,
        ridge: float,
        steps: int,
    ) -> "ChainCrf":
        """Maximize the L2-regularized likelihood of `tags`, a boolean mask of the tokens inside a span."""
        is_active = np.bincount(features.ravel(), minlength=2**FEATURE_BITS) > 0
        feature_indices = (np.cumsum(is_active, dtype=np.int32) - 1)[features]
        num_features = is_active.sum()
        observed_pairs = (tags[1:] & tags[:-1] & ~is_first[1:]).sum()
        prior_mean = np.r_[
            np.zeros(num_features), np.log((tags.sum() + 0.01) / (len(tags) + 100)), 0
        ]

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = _token_scores(params, params[-2], feature_indices)
            marginals, expected_pairs, log_partition = forward_backward(
                scores, params[-1], is_first
            )
            residuals = marginals - tags
            delta = params - prior_mean
            feature_gradient = sum(
                np.bincount(template, residuals, num_features)
                for template in feature_indices
            )
            loss = (
                log_partition
                - scores[tags].sum()
                - params[-1] * observed_pairs
                + ridge * (delta @ delta) / 2
            )
            return (
                loss,
                np.r_[
                    feature_gradient, residuals.sum(), expected_pairs - observed_pairs
                ]
                + ridge * delta,
            )

        fitted_params = minimize(objective, prior_mean, steps)
        weights = np.zeros(len(is_active), np.float32)
        weights[is_active] = fitted_params[:-2]
        return cls(weights, fitted_params[-2], fitted_params[-1])

    def marginals(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return each token's probability of being inside a span."""
        return forward_backward(
            _token_scores(self.weights, self.bias, features), self.transition, is_first
        )[0]


def _token_scores(weights: np.ndarray, bias: float, features: np.ndarray) -> np.ndarray:
    return np.clip(
        sum(weights[template] for template in features) + np.float64(bias), -50, 50
    )


def forward_backward(
    scores: np.ndarray, transition: float, is_first: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the token marginals, the expected number of adjacent inside pairs, and the log partition function."""
    emission = np.exp(scores)
    coupling = np.where(is_first, 1.0, np.exp(transition))
    ones = np.ones(len(scores))
    # With two tags, a message is a scalar, the odds of being inside: x' = emission * (1 + coupling * x) / (1 + x).
    forward = _solve_fractional_recurrence(emission * coupling, emission, ones)
    backward = _solve_fractional_recurrence(
        (emission * np.roll(coupling, -1))[::-1], emission[::-1], ones
    )[::-1]
    odds = forward * backward / emission
    pair_weights = forward[:-1] * coupling[1:] * backward[1:]
    pair_marginals = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return (
        odds / (1 + odds),
        pair_marginals.sum(where=~is_first[1:]),
        np.log1p(forward).sum(),
    )


def _solve_fractional_recurrence(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> np.ndarray:
    """Solve x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1) for all t, with an initial value of 0.

    Consecutive steps compose into one step of the same form, so each recursive call halves the chain.
    """
    values = b.copy()
    if len(values) > 1:
        a1 = a[:-1:2]
        b1 = b[:-1:2]
        c1 = c[:-1:2]
        a2 = a[1::2]
        b2 = b[1::2]
        c2 = c[1::2]
        scale = 1 / (c2 * b1 + 1)
        values[1::2] = _solve_fractional_recurrence(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
        previous = values[1:-1:2]
        values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values
