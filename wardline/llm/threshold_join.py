"""Exact search for the best partners of vectors inside score windows, in blocks of bounded size.

The search follows threshold joins with norm bounds. Dimensions are taken in
the order of their weight, a few at a time. A row is left out of the index from
the dimension on where the norms of what remains are too small to reach the
threshold alone; partial scores are accumulated over the indexed dimensions,
and pairs that cannot reach the threshold with all that remains are dropped.
The few pairs left are completed exactly. Thresholds start high and are lowered
for the windows that are not full yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Dimensions taken at once, and anchors whose partial scores are held at once.
STEP = 8
ANCHORS = 32
# Share of a row's pairs that are cheaper to complete one by one than all together.
FEW = 0.1
# Where in its window a threshold stands, round by round.
LEVELS = (0.75, 0.625, 0.5, 0.0)


class Index:
    """Rows of whole numbers, ready for threshold searches with anchors of up to ``largest`` as norm."""

    def __init__(self, rows: np.ndarray, largest: float):
        self.order = np.argsort(-np.square(rows.astype(float)).sum(0), kind="stable")
        self.norm = float(np.sqrt(np.square(rows.astype(float)).sum(1)).max(initial=0))
        # Whole numbers stay exact as floats below 2^53; larger scores need integers.
        self.exact = np.float64 if self.norm * largest < 1 << 52 else np.int64
        self.rows = np.ascontiguousarray(rows[:, self.order].astype(self.exact))
        self.left = self._left(self.rows)

    @staticmethod
    def _left(vectors: np.ndarray) -> np.ndarray:
        """Norm of what remains of each vector before every step, and 0 at the end."""
        squares = np.square(vectors.astype(float))
        starts = range(0, vectors.shape[1], STEP)
        return np.sqrt(np.stack([squares[:, d:].sum(1) for d in starts] + [np.zeros(len(vectors))]))

    def above(self, anchors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs that score at least the anchor's threshold: anchor, row and score."""
        anchors = anchors[:, self.order].astype(self.exact)
        remaining = self._left(anchors)
        scores = np.zeros((len(anchors), len(self.rows)), self.exact)
        done = np.zeros(len(self.rows), int)  # steps in which a row is indexed
        rows = np.arange(len(self.rows))
        slack = 1 + 1e-9
        for step in range(len(self.left) - 1):
            bound = remaining[step][:, None] * self.left[step][rows] * slack
            reachable = scores[:, rows] + bound >= thresholds[:, None]
            # Once the remaining dimensions reach no threshold alone, they are left out of the
            # index, unless most pairs of the row are still to be completed anyway.
            covered = (bound < thresholds[:, None]).all(0) & (reachable.mean(0) < FEW)
            rows = rows[reachable.any(0) & ~covered]
            if not len(rows):
                break
            dims = slice(step * STEP, (step + 1) * STEP)
            scores[:, rows] += anchors[:, dims] @ self.rows[rows, dims].T
            done[rows] = step + 1
        bound = np.take_along_axis(remaining.T, np.broadcast_to(done, scores.shape), 1) * self.left[done, np.arange(len(self.rows))]
        i, j = np.nonzero(scores + bound * slack >= thresholds[:, None])
        found = scores[i, j]
        for step in range(int(done[j].min(initial=len(self.left))), len(self.left) - 1):
            late = np.flatnonzero(done[j] <= step)
            dims = slice(step * STEP, (step + 1) * STEP)
            found[late] += (anchors[i[late], dims] * self.rows[j[late], dims]).sum(1)
        kept = found >= thresholds[i]
        return i[kept], j[kept], found[kept].astype(np.int64)


def best_in_windows(rows: np.ndarray, row_ids: np.ndarray, row_labels: np.ndarray, anchors: np.ndarray, anchor_ids: np.ndarray,
                    anchor_labels: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool,
                    count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The first ``count`` rows of every window: windows, row positions and scores.

    Window ``w`` belongs to anchor ``owner[w]`` and holds rows of the same (or of
    another) label that score from ``low[w]`` to ``high[w]``; the anchor itself
    never counts. Higher scores come first, ties by smaller id.
    """
    sizes = np.sqrt(np.square(anchors.astype(float)).sum(1))
    index = Index(rows, float(sizes.max(initial=0)))
    reach = sizes[owner] * index.norm * (1 + 1e-9) + 1
    floor, top = np.maximum(low - 1e-9 * np.abs(low) - 1, -reach), np.minimum(high, reach)
    waiting = np.flatnonzero(floor <= top)
    for level in LEVELS:
        wanted = floor + (top - floor) * level if level else floor
        still = []
        for first in range(0, len(waiting), ANCHORS):
            windows = waiting[first:first + ANCHORS]
            holders, holder_of = np.unique(owner[windows], return_inverse=True)
            thresholds = np.full(len(holders), np.inf)
            np.minimum.at(thresholds, holder_of, wanted[windows])
            i, j, scores = index.above(anchors[holders], thresholds)
            fits = ((row_labels[j] == anchor_labels[holders[i]]) == same_label) & (row_ids[j] != anchor_ids[holders[i]])
            i, j, scores = i[fits], j[fits], scores[fits]
            place = np.lexsort((row_ids[j], -scores, i))
            i, j, scores = i[place], j[place], scores[place]
            bounds = np.searchsorted(i, np.arange(len(holders) + 1))
            for w, holder in zip(windows, holder_of):
                mine = slice(bounds[holder], bounds[holder + 1])
                inside = np.flatnonzero((scores[mine] >= low[w]) & (scores[mine] <= high[w]))[:count] + bounds[holder]
                if len(inside) < count and level:
                    still.append(w)
                else:
                    yield np.full(len(inside), w), j[inside], scores[inside]
        waiting = np.array(still, int)
