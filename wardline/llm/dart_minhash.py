"""Signatures of weighted sets by throwing darts (DartMinHash).

Every element owns an endless series of darts that depends on the element alone.
A dart has a rank (when it lands), a height and a coordinate of the signature; it
counts if its height is below the element's weight. The earliest counting dart of
each coordinate forms the signature, so two sets agree at a coordinate with a
probability equal to their weighted Jaccard similarity. Only darts up to a rank
that depends on the set's size are ever thrown: large sets need no more of them
than small ones.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(
    elements: np.ndarray, owners: np.ndarray, count: int, size: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """A ``count`` x ``size`` array of darts for sets given as (owner, element) rows.

    ``weights`` lie in (0, 1], by default 1. An element listed twice counts once,
    with its larger weight. Owners without elements get a row of zeros.
    """
    weights = np.ones(len(elements)) if weights is None else weights
    earliest = np.full(count * size, np.inf)
    darts = np.zeros(count * size, dtype=np.uint64)
    total = np.bincount(owners, weights, minlength=count)
    # So many darts that usually each coordinate gets one; else the limit is doubled.
    limits = np.divide(size * np.log(size) + 2 * size, total, out=np.zeros(count), where=total > 0)
    while len(elements):
        _throw(elements, owners, weights, limits, size, earliest, darts)
        open_ = np.isinf(earliest).reshape(count, size).any(axis=1)
        more = open_[owners]
        elements, owners, weights = elements[more], owners[more], weights[more]
        limits = limits * 2
    return darts.reshape(count, size)


def _throw(elements, owners, weights, limits, size, earliest, darts) -> None:
    """Throw each element's darts up to its owner's limit, keeping the earliest of each coordinate."""
    reached, number, block = np.zeros(len(elements)), 0, 1
    while len(elements):
        turns = np.arange(number + 1, number + block + 1, dtype=np.uint64) * _STEP
        hashes = mix(elements[:, None] + turns)
        ranks = reached[:, None] - np.cumsum(np.log(_unit(hashes)), axis=1)
        inside = ranks <= limits[owners][:, None]
        row, column = np.nonzero(inside)
        dart = mix(hashes[row, column] + _STEP)
        counts = _unit(mix(dart)) < weights[row]
        rank, dart = ranks[row, column][counts], dart[counts]
        place = owners[row][counts] * size + (dart % np.uint64(size)).astype(np.int64)
        late_first = np.argsort(-rank)  # where places repeat, the last assignment stays
        rank, dart, place = rank[late_first], dart[late_first], place[late_first]
        better = rank < earliest[place]
        earliest[place[better]], darts[place[better]] = rank[better], dart[better]
        going = inside[:, -1]
        elements, owners, weights, reached = elements[going], owners[going], weights[going], ranks[going, -1]
        number, block = number + block, block * 2
