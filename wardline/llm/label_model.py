"""A generative model of noisy voters, fitted by expectation-maximisation.

Every voter says 1 (positive), -1 (negative) or 0 (abstains) about an item. A
voter that speaks is right with a probability of its own, its accuracy;
abstaining tells nothing. No true label is needed: voters that speak about the
same items teach the model how far each can be trusted. The input is one row
per distinct vote pattern with its number of items.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LabelModel:
    """``accuracies`` as estimated, the evidence (log odds) of each voter's word, and that of silence."""

    accuracies: np.ndarray
    evidence: np.ndarray
    prior: float = 0.0

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that each row of votes is about a positive item."""
        return 1 / (1 + np.exp(-np.clip(self.prior + votes @ self.evidence, -500, 500)))


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    start: float | np.ndarray = 0.85,
    correlated: bool = False,
    rounds: int = 100,
    strength: float = 5.0,
    prior: float = 0.0,
    trusted: np.ndarray | bool = False,
) -> LabelModel:
    """Fit the model to vote patterns ``votes`` (patterns x voters) seen ``counts`` times.

    ``start`` is the accuracy assumed beforehand, worth ``strength`` items; a
    voter who seems worse than chance is ignored. ``prior`` is the log odds of a
    positive item before anyone votes. With ``correlated``, voters
    that agree beyond what the label explains share their evidence: each is
    divided by one plus its correlations with the others within a class.
    ``trusted`` voters keep their assumed accuracy and full evidence.
    Without patterns the starting accuracies stand.
    """
    votes, counts = np.asarray(votes, dtype=float), np.asarray(counts, dtype=float)
    assumed = np.broadcast_to(np.asarray(start, dtype=float), votes.shape[1:])
    spoken = counts @ np.abs(votes)
    model = LabelModel(assumed, np.log(assumed / (1 - assumed)), prior)
    for _ in range(rounds if len(votes) else 0):
        belief = model.posterior(votes)
        # A vote v agrees with the label in (1 + v * (2 * belief - 1)) / 2 of its items.
        right = (spoken + (counts * (2 * belief - 1)) @ votes) / 2
        accuracies = np.clip((right + strength * assumed) / (spoken + strength), 0.5, 0.999)
        accuracies = np.where(trusted, assumed, accuracies)
        evidence = np.log(accuracies / (1 - accuracies))
        if correlated:
            evidence = np.where(trusted, evidence, evidence / _overlap(votes, counts, belief))
        moved = np.abs(evidence - model.evidence).max(initial=0)
        model = LabelModel(accuracies, evidence, prior)
        if moved < 1e-4:
            break
    return model


def _overlap(votes: np.ndarray, counts: np.ndarray, belief: np.ndarray) -> np.ndarray:
    """One plus the sum of each voter's positive within-class correlations with the others."""
    within = np.zeros((votes.shape[1], votes.shape[1]))
    for weight in (belief * counts, (1 - belief) * counts):
        centred = votes - (weight @ votes) / max(weight.sum(), 1e-9)
        within += (centred * weight[:, None]).T @ centred
    spread = np.sqrt(np.diag(within))
    scale = np.outer(spread, spread)
    correlation = np.divide(within, scale, out=np.zeros_like(within), where=scale > 1e-9)
    np.fill_diagonal(correlation, 0)
    return 1 + np.maximum(correlation, 0).sum(axis=1)
