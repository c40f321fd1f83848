"""Metric trees over integer points, grown from anchors, that find each point's nearest entry of a short list."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Points up to which a ball isn't divided.
LEAF = 24


class Tree(NamedTuple):
    """Balls over points; the points of each ball lie side by side. Balls without parts have -1 as their parts."""

    points: np.ndarray
    weights: np.ndarray
    row_points: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    parts: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    sums: np.ndarray
    counts: np.ndarray


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(axis=-1))


def _anchors(points: np.ndarray, number: int) -> list[np.ndarray]:
    """Divide points among anchors. Each new anchor is the point furthest from its own one, and takes the points that
    are nearer to it. Points within half the distance of the two anchors can't be nearer and aren't looked at."""
    pivots = [0]
    far = _lengths(points - points[0])
    owner = np.zeros(len(points), int)
    while len(pivots) < number and far.max() > 0:
        new = int(far.argmax())
        between = _lengths(points[pivots] - points[new])
        open_ = np.flatnonzero(far > between[owner] / 2)
        distance = _lengths(points[open_] - points[new])
        nearer = distance < far[open_]
        owner[open_[nearer]] = len(pivots)
        far[open_[nearer]] = distance[nearer]
        pivots.append(new)
    return [own for own in (np.flatnonzero(owner == k) for k in range(len(pivots))) if len(own)]


def _grow(points: np.ndarray, members: np.ndarray):
    """A ball over ``members`` as nested pairs down to arrays of members: anchors first, then the balls inside each
    anchor's share, then pairs of the nearest balls up to a single one."""
    if len(members) <= LEAF:
        return members
    shares = _anchors(points[members], max(2, int(len(members) ** 0.5)))
    if len(shares) == 1:
        return members
    balls = [_grow(points, members[own]) for own in shares]
    centres = np.array([points[members[own]].mean(axis=0) for own in shares])
    radii = np.array([_lengths(points[members[own]] - c).max() for own, c in zip(shares, centres)])
    sizes = np.array([len(own) for own in shares], float)
    reach = _lengths(centres[:, None] - centres) + radii[:, None] + radii
    np.fill_diagonal(reach, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(reach.argmin()), len(balls))
        centre = (centres[a] * sizes[a] + centres[b] * sizes[b]) / (sizes[a] + sizes[b])
        radii[a] = max(_lengths(centres[a] - centre) + radii[a], _lengths(centres[b] - centre) + radii[b])
        balls[a], centres[a], sizes[a] = (balls[a], balls[b]), centre, sizes[a] + sizes[b]
        reach[b], reach[:, b] = np.inf, np.inf
        live = np.isfinite(reach[a])
        reach[a, live] = (_lengths(centres - centre) + radii + radii[a])[live]
        reach[:, a] = reach[a]
    return balls[a]


def build(rows: np.ndarray) -> Tree:
    """The tree over the different rows of an integer matrix; ``row_points`` leads from each row to its point."""
    points, row_points, weights = np.unique(rows, axis=0, return_inverse=True, return_counts=True)
    wide = points.astype(float)
    order, begin, end, parts = [], [], [], []
    pending, placed = [(_grow(wide, np.arange(len(points))), -1, 0)], 0
    while pending:
        ball, parent, side = pending.pop()
        number = len(begin)
        if parent >= 0:
            parts[parent][side] = number
        begin.append(placed)
        end.append(placed)
        parts.append([-1, -1])
        if isinstance(ball, tuple):
            pending += [(ball[1], number, 1), (ball[0], number, 0)]
        else:
            order.append(ball)
            placed += len(ball)
            end[number] = placed
    parts = np.array(parts)
    for number in range(len(begin) - 1, -1, -1):
        if parts[number][0] >= 0:
            end[number] = end[parts[number][1]]
    order = np.concatenate(order)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    points, weights, wide = points[order], weights[order], wide[order]
    totals = np.concatenate([np.zeros((1, points.shape[1]), np.int64), (points.astype(np.int64) * weights[:, None]).cumsum(axis=0)])
    counted = np.concatenate([[0], weights.cumsum()])
    begin, end = np.array(begin), np.array(end)
    centres = np.array([wide[i:j].mean(axis=0) for i, j in zip(begin, end)])
    radii = np.array([_lengths(wide[i:j] - c).max() for i, j, c in zip(begin, end, centres)])
    return Tree(points, weights, place[row_points.reshape(-1)], begin, end, parts, centres, radii, totals[end] - totals[begin], counted[end] - counted[begin])


def nearest(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(entry of each point, sum of each entry's rows, their number); of equally near entries the first one counts.

    Every ball inherits the entries that are left to the ball around it, and drops those that another one beats for
    all of its points. With one entry left the ball is owned, and its stored sum and count are taken whole. Points in
    balls that can't be divided are compared with the entries one by one, in whole numbers.
    """
    owner = np.zeros(len(tree.points), np.int64)
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    wide = entries.astype(float)
    apart = _lengths(wide[:, None] - wide)
    # rounding errors of the distances stay far below this
    slack = 1e-9 * (_lengths(tree.centres).max() + tree.radii.max() + _lengths(wide).max() + 1) ** 2
    balls = np.array([0])
    left = np.zeros((1, len(entries)), bool)
    left[0, np.unique(entries, axis=0, return_index=True)[1]] = True
    while len(balls):
        distance = np.where(left, ((tree.centres[balls][:, None] - wide) ** 2).sum(axis=2), np.inf)
        best = distance.argmin(axis=1)
        margin = distance - distance.min(axis=1)[:, None] - 2 * tree.radii[balls][:, None] * apart[best]
        left &= ~(margin > slack)
        owned = left.sum(axis=1) == 1
        for ball, entry in zip(balls[owned], best[owned]):
            owner[tree.begin[ball] : tree.end[ball]] = entry
        np.add.at(sums, best[owned], tree.sums[balls[owned]])
        np.add.at(counts, best[owned], tree.counts[balls[owned]])
        whole = tree.parts[balls][:, 0] < 0
        single = balls[~owned & whole]
        if len(single):
            at = np.concatenate([np.arange(i, j) for i, j in zip(tree.begin[single], tree.end[single])])
            points = tree.points[at].astype(np.int64)
            owner[at] = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
            np.add.at(sums, owner[at], points * tree.weights[at][:, None])
            np.add.at(counts, owner[at], tree.weights[at])
        divided = ~owned & ~whole
        balls, left = tree.parts[balls[divided]].reshape(-1), np.repeat(left[divided], 2, axis=0)
    return owner, sums, counts
