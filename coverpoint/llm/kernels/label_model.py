"""A generative label model for weak supervision, and a linear classifier trained on its labels.

Based on Ratner et al., "Data programming", 2016. Given the latent class, the labeling functions
(LFs) form a dependency tree that maximizes mutual information (Chow and Liu, 1968). This avoids
double-counting the votes of correlated LFs.
"""

from dataclasses import dataclass

import numpy as np

_N_ITERATIONS = 30
_PSEUDO_COUNT = 0.25


@dataclass(frozen=True)
class LabelModel:
    prior: np.ndarray
    # Pairwise joint vote probabilities, indexed by (class, LF i, LF j, vote i, vote j).
    pairs: np.ndarray
    # The parent of each LF in the dependency tree. The first LF is the root.
    parents: np.ndarray

    def fire_rates(self) -> np.ndarray:
        """Return each LF's positive vote rate, by class."""
        return self.pairs[:, :, 0, 1].sum(axis=-1)

    def accuracies(self) -> np.ndarray:
        """Return the probability that each LF's 0/1 vote matches the latent class."""
        fpr, tpr = self.fire_rates()
        return self.prior[0] * (1 - fpr) + self.prior[1] * tpr

    def correlations(self) -> np.ndarray:
        """Return the pairwise LF correlations, controlling for the latent class."""
        rates = self.fire_rates()
        class_covariances = (
            self.pairs[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariances = np.tensordot(self.prior, class_covariances, axes=1)
        stddevs = np.sqrt(covariances.diagonal())
        return covariances / stddevs / stddevs[:, None]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of 0/1 votes."""
        lf_indices = np.arange(len(self.parents))
        joint = self.pairs[:, lf_indices, self.parents]
        conditional = joint / joint.sum(axis=2, keepdims=True)
        conditional[:, 0] = joint[:, 0].sum(axis=2, keepdims=True)
        log_probs = np.log(conditional)[
            :, lf_indices, votes, votes[:, self.parents]
        ].sum(axis=-1)
        return sigmoid(
            log_probs[1] - log_probs[0] + np.log(self.prior[1] / self.prior[0])
        )


def fit_label_model(
    votes: np.ndarray, weights: np.ndarray, guesses: np.ndarray, is_known: np.ndarray
) -> LabelModel:
    """Fit by expectation maximization from the soft labels `guesses`, fixed where `is_known`."""
    n_lfs = votes.shape[1]
    indicators = np.stack([1.0 - votes, votes], axis=-1).reshape(-1, 2 * n_lfs)
    for _ in range(_N_ITERATIONS):
        weights_by_class = np.stack([weights * (1 - guesses), weights * guesses])
        counts = np.stack([(indicators.T * w) @ indicators for w in weights_by_class])
        counts = counts.reshape(2, n_lfs, 2, n_lfs, 2).swapaxes(2, 3) + _PSEUDO_COUNT
        totals = weights_by_class.sum(axis=1) + 4 * _PSEUDO_COUNT
        prior = totals / totals.sum()
        pair_probs = counts / totals.reshape(2, 1, 1, 1, 1)
        model = LabelModel(prior, pair_probs, _build_dependency_tree(prior, pair_probs))
        guesses = np.where(is_known, guesses, model.posterior(votes))
    return model


def _build_dependency_tree(prior: np.ndarray, pair_probs: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree of conditional mutual information."""
    marginal_product = pair_probs.sum(axis=3, keepdims=True) * pair_probs.sum(
        axis=4, keepdims=True
    )
    mutual_info = np.tensordot(
        prior, (pair_probs * np.log(pair_probs / marginal_product)).sum(axis=(3, 4)), 1
    )
    parents = np.zeros(len(mutual_info), dtype=np.int64)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        gains = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(gains.argmax(), gains.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.3
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights to soft `targets` using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(_N_ITERATIONS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - targets) + l2_penalty * weights
        hessian = (features.T * (predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        weights -= step / max(1, np.abs(step).max())
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
