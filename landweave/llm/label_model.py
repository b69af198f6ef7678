"""Generative label model for weak supervision without ground truth (Ratner et al., 2016; Bach et al., 2017).

Each row has a latent class. Whether a labelling function (LF) fires depends on that class and on up to
two other LFs, so correlated LFs are not treated as independent evidence. The conditional probability tables
are fitted by expectation maximization, and a dependency is added when it improves the penalized log-likelihood.
"""

from dataclasses import dataclass

import numpy as np

from landweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_PARENTS = 2
MAX_ITERATIONS = 200
SMOOTHING = 0.5


@dataclass(frozen=True)
class LabelModel:
    """``rates[class, lf, state]`` is the probability that an LF fires, given the class and its ``parents``' state."""

    prior: float
    parents: tuple[tuple[int, ...], ...]
    rates: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each class and each row of votes."""
        rates = self.rates[
            :, np.arange(len(self.parents)), _parent_states(votes, self.parents)
        ]
        return np.log(np.where(votes, rates, 1 - rates)).sum(axis=2) + np.log(
            [[1 - self.prior], [self.prior]]
        )

    def posterior(
        self, votes: np.ndarray, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the probability of class 1 for each row of votes. Non-NaN labels override the inferred value."""
        log_joint = self.log_joint(votes)
        inferred = np.exp(log_joint[1] - np.logaddexp(*log_joint))
        return (
            inferred if labels is None else np.where(np.isnan(labels), inferred, labels)
        )

    def accuracies(
        self, votes: np.ndarray, counts: np.ndarray, lf_classes: np.ndarray
    ) -> np.ndarray:
        """Estimate each LF's accuracy on the rows where it fires, or NaN if it never fires."""
        prob_correct = np.where(
            lf_classes,
            self.posterior(votes)[:, None],
            1 - self.posterior(votes)[:, None],
        )
        return (
            counts
            @ (votes * prob_correct)
            / np.where(counts @ votes, counts @ votes, np.nan)
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, lf_classes: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to distinct vote patterns weighted by ``counts``. ``lf_classes`` is the class each LF votes for.

    ``labels`` is NaN where the class is unknown; labelled rows are fixed to their known class.
    """
    n_lfs = votes.shape[1]
    majority_vote = np.where(
        np.isnan(labels), votes @ np.where(lf_classes, 1, -1) > 0, labels
    )
    parameter_penalty = np.log(max(counts.sum(), 2)) / 2

    def run_em(parents: tuple[tuple[int, ...], ...]) -> tuple[float, LabelModel]:
        posterior, log_likelihood = majority_vote, -np.inf
        for _ in range(MAX_ITERATIONS):
            model = _estimate_parameters(votes, counts, posterior, parents)
            log_joint = model.log_joint(votes)
            posterior = model.posterior(votes, labels)
            prev_log_likelihood = log_likelihood
            log_likelihood = counts @ np.where(
                np.isnan(labels),
                np.logaddexp(*log_joint),
                np.where(labels == 1, log_joint[1], log_joint[0]),
            )
            if abs(log_likelihood - prev_log_likelihood) < 0.01 * parameter_penalty:
                break
        return (
            log_likelihood
            - parameter_penalty
            * sum(2 ** (len(lf_parents) + 1) for lf_parents in parents),
            model,
        )

    score, model = run_em(((),) * n_lfs)
    for parent, child in _rank_correlated_pairs(votes, counts)[: 2 * n_lfs]:
        if len(model.parents[child]) < MAX_PARENTS:
            parents = tuple(
                lf_parents + (parent,) * (lf_idx == child)
                for lf_idx, lf_parents in enumerate(model.parents)
            )
            score, model = max(
                (score, model), run_em(parents), key=lambda candidate: candidate[0]
            )
    return model


def _parent_states(
    votes: np.ndarray, parents: tuple[tuple[int, ...], ...]
) -> np.ndarray:
    bit_weights = np.zeros((len(parents), len(parents)), int)
    for lf_idx, lf_parents in enumerate(parents):
        bit_weights[list(lf_parents), lf_idx] = 2 ** np.arange(len(lf_parents))
    return votes @ bit_weights


def _estimate_parameters(
    votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray, parents: tuple
) -> LabelModel:
    weights = counts * np.array([1 - posterior, posterior])
    state_mask = _parent_states(votes, parents)[:, :, None] == np.arange(2**MAX_PARENTS)
    state_counts = np.tensordot(weights, state_mask, 1)
    vote_counts = np.tensordot(weights, state_mask & votes[:, :, None], 1)
    # Smooth towards the rate pooled across both classes so that an LF with no observations is uninformative.
    pooled_rates = (vote_counts.sum(axis=0) + SMOOTHING) / (
        state_counts.sum(axis=0) + 2 * SMOOTHING
    )
    prior = (weights[1].sum() + SMOOTHING) / (counts.sum() + 2 * SMOOTHING)
    return LabelModel(
        prior,
        parents,
        (vote_counts + SMOOTHING * pooled_rates) / (state_counts + SMOOTHING),
    )


def _rank_correlated_pairs(
    votes: np.ndarray, counts: np.ndarray
) -> list[tuple[int, int]]:
    """Return correlated LF pairs in descending order of absolute correlation."""
    centred = votes - counts @ votes / max(counts.sum(), 1)
    covariance = centred.T @ (centred * counts[:, None])
    std = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_correlation = np.triu(np.abs(covariance) / np.outer(std, std), 1).round(9)
    return sorted(
        map(tuple, np.argwhere(abs_correlation).tolist()),
        key=lambda pair: -abs_correlation[pair],
    )
