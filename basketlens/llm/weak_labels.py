"""Combining votes of unreliable labellers by expectation-maximisation.

Only the counts of vote patterns are needed, so Spark counts them over all data
and the model is fitted on a table whose size depends on the number of
labellers alone.
"""

from __future__ import annotations

import numpy as np

#: What a labeller can say: against, nothing, for.
VOTES = (-1, 0, 1)


class VoteModel:
    """Probability that an item is positive, given its labellers' votes."""

    def __init__(self, share: float, rates: np.ndarray):
        self.share = share
        #: rates[c, j, v]: how often labeller j gives vote v - 1 in class c
        self.rates = rates

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Of each row of ``votes`` (items x labellers, values of VOTES)."""
        labeller = np.arange(votes.shape[1])
        log = [np.log(self.rates[c][labeller, votes + 1]).sum(1) + np.log(p) for c, p in ((0, 1 - self.share), (1, self.share))]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -700, 700)))


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> VoteModel:
    """Fit labeller rates and the positive share to distinct vote patterns.

    Starts from the majority of the votes given; a tie or no vote counts as
    negative. Labellers are taken as independent within a class. Rates are
    smoothed by a tenth of a vote of each kind, so no vote is ever impossible.
    """
    positive = np.where(votes.sum(1) > 0, 0.95, 0.05)
    seen = np.stack([votes == v for v in VOTES], 2).astype(float)
    for _ in range(rounds):
        weights = np.stack([(1 - positive) * counts, positive * counts])
        rates = np.einsum("cp,pjv->cjv", weights, seen) + 0.1
        model = VoteModel((weights[1].sum() + 1) / (counts.sum() + 2), rates / rates.sum(2, keepdims=True))
        before, positive = positive, model.posterior(votes)
        if np.abs(before - positive).max(initial=0) < 1e-6:
            break
    return model
