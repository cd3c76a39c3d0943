"""Linear SVM and logistic regression fitted with Newton's method, for samples of bounded size."""

from collections.abc import Callable, Iterable

import numpy as np

_MAX_STEPS = 60
_L2_PENALTY = 0.05


def fit_svm(
    feature_blocks: Iterable[np.ndarray], is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear support vector machine with squared hinge loss and return its weights and bias.

    Examples are processed in the row blocks given by `feature_blocks`, to avoid copying them into one matrix.
    """
    signs = np.where(is_positive, 1, -1).astype(np.float32)[:, None]
    signed_blocks = []
    for block in feature_blocks:
        block_signs = signs[: len(block)]
        signs = signs[len(block) :]
        signed_blocks.append(
            np.hstack((block * block_signs, block_signs), dtype=np.float32)
        )

    def compute_slacks(weights: np.ndarray) -> list[np.ndarray]:
        return [
            np.maximum(1 - block @ weights.astype(np.float32), 0)
            for block in signed_blocks
        ]

    def compute_loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + cost
            * np.square(np.concatenate(compute_slacks(weights)), dtype=np.float64).sum()
        )

    weights = np.zeros(signed_blocks[0].shape[1])
    for _ in range(_MAX_STEPS):
        gradient = weights.copy()
        hessian = np.eye(len(weights))
        for block, slack in zip(signed_blocks, compute_slacks(weights)):
            support_vectors = block[slack > 0]
            gradient -= 2 * cost * (slack @ block)
            hessian += 2 * cost * (support_vectors.T @ support_vectors)
        if not _line_search_step(
            weights, np.linalg.solve(hessian, gradient), compute_loss
        ):
            break
    return weights[:-1], float(weights[-1])


def fit_logistic(
    features: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its coefficients and intercept. Platt's smoothed targets keep them finite."""
    n_positive = sample_weights[is_positive].sum()
    n_negative = sample_weights[~is_positive].sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    # Centre the features so that a constant feature gets a zero coefficient.
    feature_means = features.mean(axis=0)
    design = np.column_stack((features - feature_means, np.ones(len(features))))

    def compute_loss(coefs: np.ndarray) -> float:
        return (
            sample_weights
            @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))
            + _L2_PENALTY * coefs @ coefs / 2
        )

    coefs = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(design @ coefs)
        gradient = (sample_weights * (probs - targets)) @ design + _L2_PENALTY * coefs
        hessian = (
            design.T * (sample_weights * probs * (1 - probs))
        ) @ design + _L2_PENALTY * np.eye(len(coefs))
        if not _line_search_step(
            coefs, np.linalg.solve(hessian, gradient), compute_loss
        ):
            break
    return coefs[:-1], float(coefs[-1] - feature_means @ coefs[:-1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert `log_odds` to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _line_search_step(
    params: np.ndarray, step: np.ndarray, loss_fn: Callable[[np.ndarray], float]
) -> bool:
    """Update `params` in place by backtracking along `-step`. Return False if no step size reduces the loss."""
    initial_loss = loss_fn(params)
    for step_size in 0.5 ** np.arange(12):
        if loss_fn(params - step_size * step) < initial_loss * (1 - 1e-6):
            params -= step_size * step
            return True
    return False
