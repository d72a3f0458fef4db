"""Finding similar sets with a prefix tree.

Sets of n-gram numbers are stored in ascending order, so sets that begin alike
share the upper part of the tree, and the overlap of a probe with that part is
counted once for all of them.  A subtree is left as soon as the members still
to come, in the probe or below the node, can't lift the overlap high enough.
"""

from __future__ import annotations

import numpy as np

#: Members compared before the bounds are looked at again.
STEP = 64


class PrefixTree:
    """A tree over distinct sets, each an ascending array of unsigned numbers."""

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        sizes = np.array([len(sets[i]) for i in order])
        self.members = np.concatenate([sets[i] for i in order])
        offsets = np.cumsum(sizes) - sizes
        shared = [0]  # members that a set has in common with the one before it, from the start
        for a, b in zip(order, order[1:]):
            n = min(len(sets[a]), len(sets[b]))
            differ = np.flatnonzero(sets[a][:n] != sets[b][:n])
            shared.append(int(differ[0]) if len(differ) else n)
        shared = np.array([*shared, 0])
        first, length, least, most, leaf, children, depths = [], [], [], [], [], [], []

        def add(low: int, high: int, depth: int) -> int:
            """Node for the sorted sets ``low`` to ``high``, from the given depth on."""
            end = int(sizes[low]) if high == low + 1 else int(shared[low + 1 : high].min())
            first.append(offsets[low] + depth)
            length.append(end - depth)
            least.append(sizes[low:high].min())
            most.append(sizes[low:high].max())
            leaf.append(order[low] if high == low + 1 else -1)
            depths.append(depth)
            children.append((low, high, end))
            return len(first) - 1

        self.child_first, self.child_count = [], []
        add(0, len(order), 0)
        at = 0
        while at < len(first):
            low, high, end = children[at]
            self.child_first.append(len(first))
            if high > low + 1:
                cuts = [low, *(low + 1 + np.flatnonzero(shared[low + 1 : high] == end)).tolist(), high]
                for a, b in zip(cuts, cuts[1:]):
                    add(a, b, end)
            self.child_count.append(len(first) - self.child_first[-1])
            at += 1
        self.first, self.length, self.least, self.most, self.leaf, self.depth, self.child_first, self.child_count = (
            np.array(x, dtype=np.int64) for x in
            (first, length, least, most, leaf, depths, self.child_first, self.child_count))

    def similar(self, probe: np.ndarray, num: int, den: int) -> np.ndarray:
        """Positions of the sets whose overlap with the probe is at least num/den of the union."""
        node, used, overlap = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        found = []
        while len(node):
            take = np.minimum(self.length[node] - used, STEP)
            start = self.first[node] + used
            ends = np.cumsum(take)
            some = self.members[np.repeat(start - (ends - take), take) + np.arange(int(ends[-1]))]
            at = np.searchsorted(probe, some)
            hits = np.concatenate([[0], np.cumsum(probe[np.minimum(at, len(probe) - 1)] == some)])
            overlap = overlap + hits[ends] - hits[ends - take]
            used = used + take
            depth = self.depth[node] + used
            last = self.members[np.maximum(self.first[node] + used - 1, 0)]
            left = np.where(depth > 0, len(probe) - np.searchsorted(probe, last, side="right"), len(probe))
            bound = overlap + np.minimum(left, self.most[node] - depth)
            alive = (num + den) * bound >= num * (len(probe) + self.least[node])
            done = used == self.length[node]
            leaves = alive & done & (self.leaf[node] >= 0)
            found.append(self.leaf[node[leaves]])
            grow, stay = alive & done & ~leaves, alive & ~done
            n = self.child_count[node[grow]]
            below = np.repeat(self.child_first[node[grow]] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
            node = np.concatenate([node[stay], below])
            used = np.concatenate([used[stay], np.zeros(len(below), np.int64)])
            overlap = np.concatenate([overlap[stay], np.repeat(overlap[grow], n)])
        return np.concatenate(found)


def links(sets: list[np.ndarray], num: int, den: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs with that similarity do.

    Two sets of one group need no comparison, so once every set outside the
    largest group has been compared with all others, nothing is left to find.
    """
    if len(sets) < 2:
        return []
    tree, group = PrefixTree(sets), np.arange(len(sets))
    open_, out = np.ones(len(sets), dtype=bool), []
    while True:
        largest = np.bincount(group).argmax()
        rest = np.flatnonzero(open_ & (group != largest))
        if not len(rest):
            return out
        probe = int(rest[0])
        open_[probe] = False
        for other in tree.similar(sets[probe], num, den).tolist():
            if group[other] != group[probe]:
                out.append((probe, other))
                group[group == group[other]] = group[probe]
