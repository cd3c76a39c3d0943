"""A linear-chain conditional random field with two labels and up to 63 binary features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from thriftwatt.llm.arrays import expand_run_ids, concat_ranges

_N_FEATURES = 63
_N_EDGE_TYPES = 2


class Chain(NamedTuple):
    """A training sequence with a feature bitmask, incoming edge type (0 or 1) and label for each step."""

    features: Sequence[int]
    edges: Sequence[int]
    labels: Sequence[int]


@dataclass(frozen=True)
class ChainModel:
    """Scores a label sequence by summing the feature `weights` of steps labelled 1 and `transitions[edge, from, to]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: Sequence[int], edges: Sequence[int]) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to label 0."""
        if not features:
            return []
        unary_scores = (_indicators(np.array(features)) @ self.weights).tolist()
        transitions = self.transitions.tolist()
        score_0 = 0.0
        score_1 = unary_scores[0]
        backpointers = []
        for unary_score, edge in zip(unary_scores[1:], edges[1:]):
            (t00, t01), (t10, t11) = transitions[edge]
            backpointers.append(
                (score_1 + t10 > score_0 + t00, score_1 + t11 > score_0 + t01)
            )
            score_0, score_1 = (
                max(score_0 + t00, score_1 + t10),
                max(score_0 + t01, score_1 + t11) + unary_score,
            )
        labels = [score_1 > score_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_chains(
    chains: Sequence[Chain], *, penalty: float = 0.2, max_steps: int = 120
) -> ChainModel:
    """Fit a model to the non-empty `chains` by maximum likelihood, with L2 regularisation strength `penalty`."""
    likelihood = Likelihood(chains)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = likelihood.loss_and_gradient(parameters)
        return (
            loss + penalty * parameters @ parameters / 2,
            gradient + penalty * parameters,
        )

    return _model_from_parameters(
        _minimise_bfgs(objective, np.zeros(_N_FEATURES + 4 * _N_EDGE_TYPES), max_steps)
    )


class Likelihood:
    """The likelihood of labelled chains, padded into one batch to vectorise the forward-backward algorithm."""

    def __init__(self, chains: Sequence[Chain]):
        lengths = np.array([len(chain.labels) for chain in chains])
        indices = concat_ranges(0, lengths), expand_run_ids(lengths)
        features, self._edges, self._labels = padded_arrays = np.zeros(
            (3, lengths.max(), len(chains)), np.int64
        )
        for padded, values in zip(padded_arrays, zip(*chains)):
            padded[indices] = np.concatenate(values)
        self._is_real = np.arange(lengths.max())[:, None] < lengths
        patterns, self._patterns = np.unique(features, return_inverse=True)
        self._indicators = _indicators(patterns)

    def loss_and_gradient(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the labels and its gradient (expected minus observed counts)."""
        model = _model_from_parameters(parameters)
        mask = self._is_real
        labels = self._labels
        unary_scores = (self._indicators @ model.weights)[self._patterns]
        emissions = np.stack((np.zeros_like(unary_scores), unary_scores), axis=-1)
        scores = model.transitions[self._edges] + emissions[:, :, None, :]
        # Padding steps carry the last label forward at zero cost.
        scores[~mask] = [[0, -np.inf], [-np.inf, 0]]

        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for step in range(1, len(scores)):
            incoming = forward[step - 1][:, :, None] + scores[step]
            forward[step] = np.logaddexp(incoming[:, 0], incoming[:, 1])
            outgoing = scores[-step] + backward[-step][:, None, :]
            backward[-step - 1] = np.logaddexp(outgoing[:, :, 0], outgoing[:, :, 1])
        log_z = np.logaddexp(*forward[-1].T)

        residuals = (
            np.exp(forward[:, :, 1] + backward[:, :, 1] - log_z) - labels
        ) * mask
        feature_gradient = (
            np.bincount(self._patterns.ravel(), residuals.ravel()) @ self._indicators
        )
        pair_marginals = np.exp(
            forward[:-1, :, :, None]
            + scores[1:]
            + backward[1:, :, None, :]
            - log_z[:, None, None]
        )
        expected = [
            pair_marginals[mask[1:] & (self._edges[1:] == edge_type)].sum(axis=0)
            for edge_type in range(_N_EDGE_TYPES)
        ]
        observed = np.bincount(
            (4 * self._edges[1:] + 2 * labels[:-1] + labels[1:])[mask[1:]],
            minlength=4 * _N_EDGE_TYPES,
        )
        loss = (
            log_z.sum()
            - (unary_scores * labels).sum()
            - observed @ model.transitions.ravel()
        )
        return loss, np.append(feature_gradient, np.ravel(expected) - observed)


def _model_from_parameters(parameters: np.ndarray) -> ChainModel:
    return ChainModel(
        parameters[:_N_FEATURES], parameters[_N_FEATURES:].reshape(_N_EDGE_TYPES, 2, 2)
    )


def _indicators(features: np.ndarray) -> np.ndarray:
    return (features[:, None] >> np.arange(_N_FEATURES) & 1).astype(float)


def _minimise_bfgs(objective, point: np.ndarray, max_steps: int) -> np.ndarray:
    """Minimise a strictly convex `objective` returning (value, gradient), using BFGS with backtracking line search."""
    value, gradient = objective(point)
    identity = np.eye(len(point))
    inverse_hessian = identity.copy()
    for _ in range(max_steps):
        step = -inverse_hessian @ gradient
        step /= max(np.abs(step).max(), 1)
        if -step @ gradient < 1e-3:
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * step @ gradient:
            step /= 2
        gradient_delta = trial[1] - gradient
        update = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = update @ inverse_hessian @ update.T + np.outer(step, step) / (
            step @ gradient_delta
        )
        point, (value, gradient) = point + step, trial
    return point
