"""Metric trees that find the nearest of many candidates for whole groups of points at once.

Trees are built by the anchors hierarchy, from the middle out: anchors are chosen far
apart, each takes the points nearest to it, the anchors' balls are merged upwards into
a tree, and each ball is divided further in the same way. Every ball keeps the sum and
the number of its points.
"""

from __future__ import annotations

import io
from dataclasses import asdict, dataclass

import numpy as np

LEAF = 24      # points in a ball that isn't divided further
AT_ONCE = 4096  # points compared with all candidates at once


def anchored(points: np.ndarray) -> list[np.ndarray]:
    """The points dealt to about sqrt(n) anchors: each new one is the point farthest from its own."""
    owner = np.zeros(len(points), int)
    reach = ((points - points[0]) ** 2).sum(axis=1)
    for anchor in range(1, int(len(points) ** 0.5) + 1):
        far = int(reach.argmax())
        if reach[far] == 0:
            break
        distance = ((points - points[far]) ** 2).sum(axis=1)
        closer = distance < reach
        owner[closer], reach[closer] = anchor, distance[closer]
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)


class Tree:
    """The nodes of one tree, and the sequence in which its nodes cover the points.

    A node is (first, last, left, right, centre, radius): it covers the points of
    ``sequence[first:last]`` and has two children, or -1 for both.
    """

    def __init__(self, points: np.ndarray):
        self.points, self.nodes, self.order, self.size = points, [], [], 0
        self.root = self.divide(np.arange(len(points)))
        self.sequence = np.concatenate(self.order)

    def divide(self, chosen: np.ndarray) -> int:
        """Add the nodes over the ``chosen`` points; the number of the topmost one."""
        here = self.points[chosen]
        groups = anchored(here) if len(chosen) > LEAF else [chosen]
        if len(groups) > 1:
            return self.place(merged([here[g] for g in groups], [chosen[g] for g in groups]))
        centre = here.mean(axis=0)
        self.order.append(chosen)
        self.size += len(chosen)
        self.nodes.append((self.size - len(chosen), self.size, -1, -1, centre, farthest(here, centre)))
        return len(self.nodes) - 1

    def place(self, ball) -> int:
        if isinstance(ball, np.ndarray):
            return self.divide(ball)
        first, (one, other, centre, radius) = self.size, ball
        children = self.place(one), self.place(other)
        self.nodes.append((first, self.size, *children, centre, radius))
        return len(self.nodes) - 1


def farthest(points: np.ndarray, centre: np.ndarray) -> float:
    return float(np.sqrt(((points - centre) ** 2).sum(axis=1).max()))


def merged(groups: list[np.ndarray], names: list):
    """The groups' ``names`` nested as (one, other, centre, radius): each time, the two balls
    are joined whose common ball is the smallest."""
    centre = np.array([g.mean(axis=0) for g in groups])
    radius = np.array([farthest(g, c) for g, c in zip(groups, centre, strict=True)])
    weight = np.array([len(g) for g in groups], float)

    def joined(i: int) -> np.ndarray:
        """Radius of the ball around the common centre of ball i and each other one."""
        share = weight / (weight + weight[i])
        apart = np.sqrt(((centre - centre[i]) ** 2).sum(axis=1))
        size = np.maximum(apart * share + radius[i], apart * (1 - share) + radius)
        size[i] = np.inf
        return size

    sizes, a = np.array([joined(i) for i in range(len(groups))]), 0
    for _ in range(len(groups) - 1):
        a, b = divmod(int(sizes.argmin()), len(groups))
        middle = (centre[a] * weight[a] + centre[b] * weight[b]) / (weight[a] + weight[b])
        names[a] = (names[a], names[b], middle, sizes[a, b])
        centre[a], radius[a], weight[a] = middle, sizes[a, b], weight[a] + weight[b]
        radius[b] = np.inf  # gone: no ball can be joined with it
        sizes[b] = sizes[:, b] = np.inf
        sizes[a] = sizes[:, a] = joined(a)
    return names[a]


@dataclass
class Forest:
    """One tree for each position of the rows it was grown from, over the distinct points there.

    Node i belongs to position ``part[i]`` and covers ``points[first[i]:last[i]]``.
    ``place[r, p]`` is the point at position p of row r; ``times`` counts its rows.
    """

    points: np.ndarray
    times: np.ndarray
    place: np.ndarray
    part: np.ndarray
    first: np.ndarray
    last: np.ndarray
    left: np.ndarray
    right: np.ndarray
    centre: np.ndarray
    radius: np.ndarray

    @classmethod
    def grown(cls, rows: np.ndarray) -> Forest:
        """The trees over ``rows``, whole numbers by (row, position, component)."""
        points, times, places, nodes, size = [], [], [], [], 0
        for part in range(rows.shape[1]):
            distinct, place, many = np.unique(rows[:, part], axis=0, return_inverse=True, return_counts=True)
            tree, above = Tree(distinct), len(nodes)
            nodes += [(part, size + first, size + last, left + above if left >= 0 else -1,
                       right + above if right >= 0 else -1, centre, radius)
                      for first, last, left, right, centre, radius in tree.nodes]
            points.append(distinct[tree.sequence])
            times.append(many[tree.sequence])
            places.append(size + np.argsort(tree.sequence)[place.reshape(-1)])
            size += len(distinct)
        return cls(np.concatenate(points), np.concatenate(times), np.stack(places, axis=1),
                   *map(np.array, zip(*nodes, strict=True)))

    def to_bytes(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, **{name: a.astype(np.int32) if a.dtype == np.int64 else a for name, a in asdict(self).items()})
        return file.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Forest:
        with np.load(io.BytesIO(data)) as file:
            return cls(**{name: a.astype(np.int64) if a.dtype == np.int32 else a for name, a in file.items()})

    def owners(self, candidates: np.ndarray) -> tuple[np.ndarray, ...]:
        """Who is nearest: nodes and the owner of all their points; other points, their positions and owners.

        ``candidates`` are whole numbers by (position, candidate, component). Of equally near
        ones the first owns a point. A node inherits the candidates that may own any point of
        its parent, and drops those that are too far for its own ball.
        """
        same = (candidates[:, :, None] == candidates[:, None]).all(axis=3)
        first = same.argmax(axis=2) == np.arange(candidates.shape[1])  # a repeated one owns nothing
        nodes = np.setdiff1d(np.arange(len(self.part)), np.concatenate([self.left, self.right]))
        left_over, whole, loose = first[self.part[nodes]], [], []
        while len(nodes):
            gap = candidates[self.part[nodes]] - self.centre[nodes][:, None]
            distance = np.where(left_over, np.sqrt((gap ** 2).sum(axis=2)), np.inf)
            # No candidate beyond this is nearest to any point; the margin covers rounding.
            reach = (distance.min(axis=1) + 2 * self.radius[nodes]) * (1 + 1e-9) + 1e-6
            left_over &= distance <= reach[:, None]
            alone = left_over.sum(axis=1) == 1
            leaf = ~alone & (self.left[nodes] < 0)
            whole.append((nodes[alone], left_over[alone].argmax(axis=1)))
            loose.append((nodes[leaf], left_over[leaf]))
            inner = nodes[~alone & ~leaf]
            left_over = np.concatenate([left_over[~alone & ~leaf]] * 2)
            nodes = np.concatenate([self.left[inner], self.right[inner]])
        balls, ball_owners = map(np.concatenate, zip(*whole, strict=True))
        leaves, left_over = map(np.concatenate, zip(*loose, strict=True))
        points, leaf = self.covered(leaves)
        owners, part = np.empty(len(points), int), self.part[leaves[leaf]]
        for at in range(0, len(points), AT_ONCE):
            some = slice(at, at + AT_ONCE)
            squared = ((candidates[part[some]] - self.points[points[some]][:, None]) ** 2).sum(axis=2)
            owners[some] = np.where(left_over[leaf[some]], squared, np.iinfo(np.int64).max).argmin(axis=1)
        return balls, ball_owners, points, part, owners

    def covered(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The points that the nodes cover, and for each which of ``nodes`` covers it."""
        sizes = self.last[nodes] - self.first[nodes]
        which = np.repeat(np.arange(len(nodes)), sizes)
        return np.arange(len(which)) + np.repeat(self.first[nodes] - np.cumsum(sizes) + sizes, sizes), which

    def shares(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the rows' points that each candidate owns."""
        balls, ball_owners, points, part, owners = self.owners(candidates)
        weighted = np.hstack([self.points * self.times[:, None], self.times[:, None]])
        until = np.vstack([np.zeros_like(weighted[:1]), np.cumsum(weighted, axis=0)])
        total = np.zeros((*candidates.shape[:2], weighted.shape[1]), np.int64)
        np.add.at(total, (self.part[balls], ball_owners), until[self.last[balls]] - until[self.first[balls]])
        np.add.at(total, (part, owners), weighted[points])
        return total[..., :-1], total[..., -1]

    def nearest(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest candidate for each row and position, and its squared distance."""
        balls, ball_owners, points, _, owners = self.owners(candidates)
        covered, which = self.covered(balls)
        found = np.empty(len(self.points), int)
        found[covered], found[points] = ball_owners[which], owners
        chosen = found[self.place]
        gap = candidates[np.arange(self.place.shape[1]), chosen] - self.points[self.place]
        return chosen, (gap ** 2).sum(axis=2)
