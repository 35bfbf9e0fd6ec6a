"""Metric trees over points, and the nearest of a few entries for all points of a tree at once.

A tree is built middle-out.  Anchors, about as many as the square root of the number of points, are set one after
the other at the point farthest from its anchor, and take over the points that are nearer to them.  Below, every
anchor's points are cut the same way; above, the two balls that fit into the smallest common ball are joined until
one is left.  Every ball knows the sum and number of its points.

To assign points, entries are passed down from ball to ball.  An entry is struck off the list when another one is nearer
for every point that the ball could hold.  A ball with one entry left belongs to it as a whole, and its cached sum
counts without a look at its points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Balls of at most this many points are not cut further.
LEAF = 48


@dataclass
class MetricTree:
    """Balls as arrays.  Ball i holds ``points[start[i]:end[i]]``; its halves are ``children[i]``, or -1 for a leaf."""

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    children: np.ndarray
    total: np.ndarray
    radius: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> MetricTree:
        """The tree of at least one point; ``order`` gives each stored point's place in ``points``."""
        balls, order, at = [], [], 0
        stack = [(grow(points.astype(np.float64), np.arange(len(points))), -1, 0)]
        while stack:
            (members, halves), parent, side = stack.pop()
            if parent >= 0:
                balls[parent][2][side] = len(balls)
            balls.append([at, at + len(members), [-1, -1]])
            if halves is None:
                order.append(members)
                at += len(members)
            else:
                # The first half comes next, so a ball's points stay together.
                stack += [(halves[1], len(balls) - 1, 1), (halves[0], len(balls) - 1, 0)]
        order = np.concatenate(order)
        start, end = (np.array([b[k] for b in balls]) for k in (0, 1))
        stored = points[order]
        sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), stored.cumsum(0)])
        total = sums[end] - sums[start]
        centre = total / (end - start)[:, None]
        radius = np.array([np.sqrt(((stored[a:b] - c) ** 2).sum(1).max()) for a, b, c in zip(start, end, centre, strict=True)])
        return cls(stored, order, start, end, np.array([b[2] for b in balls]), total, radius)

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of every point, ties to the lower index.

        Returns balls owned as a whole with their entries, then single points with theirs.
        """
        n_entries = len(entries)
        apart = np.sqrt(((entries[:, None] - entries) ** 2).sum(2).astype(np.float64))
        alive = np.zeros((1, n_entries), bool)
        alive[0, np.unique(entries, axis=0, return_index=True)[1]] = True
        balls, owned, leaves = np.zeros(1, np.int64), [], []
        while len(balls):
            centre = self.total[balls] / (self.end - self.start)[balls][:, None]
            distance = np.where(alive, ((centre[:, None] - entries) ** 2).sum(2), np.inf)
            best = distance.argmin(1)
            least = distance[np.arange(len(balls)), best][:, None]
            # How much nearer the best entry is than another varies over a ball by at most this; the rest guards rounding.
            reach = 2 * self.radius[balls][:, None] * apart[best]
            alive = alive & (distance - least <= reach + 1e-9 * (np.where(alive, distance, 0) + least + reach) + 1e-6)
            single = alive.sum(1) == 1
            owned.append((balls[single], best[single]))
            leaf = self.children[balls, 0] < 0
            leaves.append((balls[leaf & ~single], alive[leaf & ~single]))
            inner = ~leaf & ~single
            balls, alive = self.children[balls[inner]].ravel(), np.repeat(alive[inner], 2, axis=0)
        whole, owner = (np.concatenate(x) for x in zip(*owned, strict=True))
        open_leaves, lists = (np.concatenate(x) for x in zip(*leaves, strict=True))
        sizes = self.end[open_leaves] - self.start[open_leaves]
        places = spans(self.start[open_leaves], sizes)
        point, entry = np.nonzero(np.repeat(lists, sizes, axis=0))
        if not len(point):
            return whole, owner, places, np.empty(0, np.int64)
        distance = ((self.points[places[point]] - entries[entry]) ** 2).sum(1)
        first = np.flatnonzero(np.append(True, point[1:] != point[:-1]))
        hit = np.flatnonzero(distance == np.minimum.reduceat(distance, first)[point])[::-1]
        chosen = np.empty(len(places), np.int64)
        chosen[point[hit]] = entry[hit]
        return whole, owner, places, chosen

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Per entry the sum of its points' components, and their number in the last column."""
        balls, owner, places, chosen = self.nearest(entries)
        found = np.zeros((len(entries), self.points.shape[1] + 1), np.int64)
        np.add.at(found, owner, np.column_stack([self.total[balls], (self.end - self.start)[balls]]))
        np.add.at(found, chosen, np.column_stack([self.points[places], np.ones(len(places), np.int64)]))
        return found

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of every point, in the order the tree was given them."""
        balls, owner, places, chosen = self.nearest(entries)
        sizes = (self.end - self.start)[balls]
        stored = np.empty(len(self.points), np.int64)
        stored[spans(self.start[balls], sizes)] = np.repeat(owner, sizes)
        stored[places] = chosen
        nearest, error = np.empty_like(stored), np.empty_like(stored)
        nearest[self.order] = stored
        error[self.order] = ((self.points - entries[stored]) ** 2).sum(1)
        return nearest, error


def spans(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one run after the other."""
    return np.repeat(start - np.append(0, sizes.cumsum()[:-1]), sizes) + np.arange(sizes.sum()) if len(start) else start


def grow(points: np.ndarray, members: np.ndarray) -> tuple:
    """The ball of ``members`` as (members, halves); leaves have no halves."""
    if len(members) <= LEAF:
        return members, None
    groups = anchor_groups(points[members])
    if len(groups) == 1:
        # All points are equal.
        return members, None
    return join([grow(points, members[g]) for g in groups], points)


def anchor_groups(points: np.ndarray) -> list[np.ndarray]:
    """Points by their nearest anchor."""
    anchors = [0]
    owner, distance = np.zeros(len(points), np.int64), np.sqrt(((points - points[0]) ** 2).sum(1))
    for _ in range(int(len(points) ** 0.5)):
        far = int(distance.argmax())
        if distance[far] == 0:
            break
        between = np.sqrt(((points[anchors] - points[far]) ** 2).sum(1))
        # A point nearer to its anchor than half the way to the new one cannot change sides.
        open_ = np.flatnonzero(distance > between[owner] / 2)
        new = np.sqrt(((points[open_] - points[far]) ** 2).sum(1))
        won = new < distance[open_]
        owner[open_[won]], distance[open_[won]] = len(anchors), new[won]
        anchors.append(far)
    order = np.argsort(owner, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)
    return groups


def join(balls: list[tuple], points: np.ndarray) -> tuple:
    """Join the two balls with the smallest common ball until one is left."""
    count = np.array([len(b[0]) for b in balls], float)
    centre = np.stack([points[b[0]].mean(0) for b in balls])
    radius = np.array([np.sqrt(((points[b[0]] - c) ** 2).sum(1).max()) for b, c in zip(balls, centre, strict=True)])
    around = np.sqrt(((centre[:, None] - centre) ** 2).sum(2)) + radius[:, None] + radius
    np.fill_diagonal(around, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(around.argmin()), len(balls))
        balls[a] = (np.concatenate([balls[a][0], balls[b][0]]), (balls[a], balls[b]))
        middle = (centre[a] * count[a] + centre[b] * count[b]) / (count[a] + count[b])
        radius[a] = max(np.sqrt(((centre[k] - middle) ** 2).sum()) + radius[k] for k in (a, b))
        centre[a], count[a] = middle, count[a] + count[b]
        around[b, :] = around[:, b] = np.inf
        line = np.sqrt(((centre - middle) ** 2).sum(1)) + radius + radius[a]
        line[np.isinf(around[a])] = np.inf
        around[a, :] = around[:, a] = line
    return balls[a]
