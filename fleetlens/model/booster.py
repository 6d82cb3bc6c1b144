"""A compact multiclass histogram booster in NumPy, for one Spark task or for the parts of a distributed fit.

Every round fits one tree for all classes together on the gradients of the
softmax loss, with L2 regularisation of the leaves. Numbers are cut at
quantiles, with missing ones below all others; text columns are categories, and
a split takes one category out, so their number is not limited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd

#: Joint cells of a group of columns: their sums stay in the processor's cache.
JOINT = 1 << 14


@dataclass(frozen=True)
class BoostParams:
    """Settings of the boosted trees, in the terms of a candidate grid row."""

    iterations: int = 300
    depth: int = 3
    learning_rate: float = 0.05
    l2_leaf_reg: float = 3.0
    border_count: int = 64

    @classmethod
    def from_row(cls, row) -> "BoostParams":
        d = row if isinstance(row, dict) else row.asDict()
        return cls(int(d["iterations"]), int(d["depth"]), float(d["learning_rate"]), float(d["l2_leaf_reg"]), int(d["border_count"]))

    def as_dict(self) -> dict:
        return asdict(self)


@dataclass
class Booster:
    """Per column its borders or categories; per tree the splits of its inner nodes and its leaves' values."""

    classes: list[str]
    numbers: list[str]
    texts: list[str]
    borders: list[np.ndarray]
    categories: list[list[str]]
    start: np.ndarray
    columns: np.ndarray  # (trees, inner nodes)
    cuts: np.ndarray
    leaves: np.ndarray  # (trees, leaves, classes)

    def binned(self, frame: pd.DataFrame) -> np.ndarray:
        """Each value's bin; 0 holds missing numbers, and missing and unknown categories."""
        out = [np.searchsorted(b, x, "right") + 1 - (len(b) + 1) * np.isnan(x)
               for b, x in ((b, frame[c].to_numpy(float, na_value=np.nan)) for c, b in zip(self.numbers, self.borders))]
        out += [pd.Index(names).get_indexer(frame[c]) + 1 for c, names in zip(self.texts, self.categories)]
        return np.stack(out).astype(np.int32).T if out else np.zeros((len(frame), 0), np.int32)

    def raised(self, frame: pd.DataFrame) -> Iterator[np.ndarray]:
        """The scores after each round, of which :func:`softmax` makes class probabilities."""
        bins, raw = self.binned(frame), np.tile(self.start, (len(frame), 1))
        for columns, cuts, leaves in zip(self.columns, self.cuts, self.leaves):
            raw = raw + leaves[leaf_of(bins, columns, cuts, len(self.numbers))]
            yield raw

    def probabilities(self, frame: pd.DataFrame) -> np.ndarray:
        raw = np.tile(self.start, (len(frame), 1))
        for raw in self.raised(frame):
            pass
        return softmax(raw)

    def splits(self, tree: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
        """The splits of a tree's first levels."""
        return self.columns[tree, : 2**levels - 1], self.cuts[tree, : 2**levels - 1]

    def cut_to(self, rounds: int) -> "Booster":
        """The model as it stood after ``rounds`` rounds."""
        kept = {k: getattr(self, k)[:rounds] for k in ("columns", "cuts", "leaves")}
        return Booster(**{**self.__dict__, **kept})


def softmax(raw: np.ndarray) -> np.ndarray:
    """Each row's probabilities, kept class by class: a few long columns are faster than many short rows."""
    raw = np.ascontiguousarray(raw.T)
    e = np.exp(raw - raw.max(axis=0))
    return (e / e.sum(axis=0)).T


def leaf_of(bins: np.ndarray, columns: np.ndarray, cuts: np.ndarray, numbers: int) -> np.ndarray:
    """The leaf of every row. A number above its cut and a category equal to it go right."""
    right = [bins[:, c] > cut if c < numbers else bins[:, c] == cut for c, cut in zip(columns, cuts)]
    found = [np.full(len(bins), leaf, np.int32) for leaf in range(len(columns) + 1)]
    while len(found) > 1:  # from the leaves to the root, two by two
        above = len(found) // 2
        found = [np.where(r, found[2 * i + 1], found[2 * i]) for i, r in enumerate(right[above - 1 : 2 * above - 1])]
    return found[0].astype(np.int64)


def border_ranks(distinct: int, params: BoostParams) -> np.ndarray:
    """Which of a number's sorted distinct values are its borders."""
    return np.unique(np.linspace(0, distinct - 1, min(distinct, params.border_count + 1)).astype(int)[1:])


def untrained(classes: dict[str, int], numbers: dict[str, np.ndarray], texts: dict[str, list[str]], params: BoostParams) -> Booster:
    """A model without trees from the rows of each class, the borders of each number and the categories of each text column."""
    if len(classes) < 2:
        raise ValueError(f"need at least two classes to train, found {sorted(classes)}")
    names = sorted(classes)
    sizes = np.array([classes[c] for c in names])
    inner = 2**params.depth - 1
    shape = (params.iterations, inner)
    return Booster(
        names, list(numbers), list(texts), list(numbers.values()), list(texts.values()), np.log(sizes / sizes.sum()), np.zeros(shape, np.int32),
        np.full(shape, np.iinfo(np.int32).max, np.int32), np.zeros((params.iterations, inner + 1, len(classes))),
    )


def fit_booster(frame: pd.DataFrame, label: str, numbers: list[str], texts: list[str], params: BoostParams) -> Booster:
    """Fit on rows with a label. The result depends on the rows, not on their order."""
    frame = frame[frame[label].notna()]
    classes, y, sizes = np.unique(frame[label].to_numpy(str), return_inverse=True, return_counts=True)
    borders = {}
    for c in numbers:
        values = frame[c].to_numpy(float, na_value=np.nan)
        values = np.unique(values[~np.isnan(values)])
        borders[c] = values[border_ranks(len(values), params)] if len(values) else np.zeros(0)
    categories = {c: sorted(frame[c].dropna().unique()) for c in texts}
    model = untrained(dict(zip(classes.tolist(), sizes)), borders, categories, params)
    bins = model.binned(frame)
    # Sorted, then mixed: sums are slow where neighbouring rows fall into the same cells.
    order = np.random.default_rng(0).permutation(len(bins))
    order = np.lexsort((*bins.T, y))[order]
    bins, truth = np.asfortranarray(bins[order], np.int64), np.eye(len(classes))[y[order]]
    layout = Layout(model)
    raw = np.tile(model.start, (len(bins), 1))
    for tree in range(params.iterations):
        values = gradients(raw, truth)
        node = np.zeros(len(bins), np.int64)
        total = by_node(node, values, 1)
        sums = layout.histogram(bins, node, values, 1) if params.depth else None
        for level in range(params.depth):
            if level:
                sums = layout.halved(sums, bins, node, values, total)
            total = layout.split(tree, level, [layout.best(0, sums, total, params)], total)
            node = leaf_of(bins, *model.splits(tree, level + 1), len(numbers))
        model.leaves[tree] = leaf_values(total, params)
        raw += model.leaves[tree][node]
    return model


def gradients(raw: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Per row the slope and the curvature of the loss in each class, and 1."""
    p = softmax(raw).T
    return np.concatenate([p - truth.T, p * (1 - p), np.ones((1, len(raw)))]).T


def by_node(node: np.ndarray, values: np.ndarray, nodes: int) -> np.ndarray:
    return np.stack([np.bincount(node, v, nodes) for v in values.T], axis=1)


def leaf_values(total: np.ndarray, params: BoostParams) -> np.ndarray:
    classes = total.shape[1] // 2
    return -params.learning_rate * total[:, :classes] / (total[:, classes:-1] + params.l2_leaf_reg + 1e-9)


def first_best(gains: np.ndarray) -> np.ndarray:
    """Where each row's largest gain stands first; gains that only rounding tells apart are equal."""
    top = gains.max(axis=1, keepdims=True)
    return (gains >= top - 1e-9 * np.maximum(top, 1)).argmax(axis=1)


class Layout:
    """The flat histogram of all columns of a model: where each value counts, and which cuts a column allows."""

    def __init__(self, model: Booster):
        self.sizes = np.array([len(b) + 2 for b in model.borders] + [len(c) + 1 for c in model.categories])
        self.model, self.width = model, int(self.sizes.sum())
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.column = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.cut = np.arange(self.width) - self.starts[self.column]
        self.ordered = int(self.sizes[: len(model.numbers)].sum())
        self.first = self.starts[self.column[: self.ordered]]

    def histogram(self, bins: np.ndarray, node: np.ndarray, values: np.ndarray, nodes: int) -> np.ndarray:
        """Sums of ``values`` by node and cell.

        Rows are summed by the joint cells of a few columns, whose own sums follow from those without another look at the rows.
        """
        sums, weights = np.empty((nodes, self.width, values.shape[1])), np.ascontiguousarray(values.T)
        for group in self.groups(min(JOINT, len(bins) // 2) // nodes):
            cells, shape = node, (len(weights), nodes, *self.sizes[group])
            for column in group:
                cells = cells * self.sizes[column] + bins[:, column]
            joint = np.stack([np.bincount(cells, weight, nodes * math.prod(shape[2:])) for weight in weights]).reshape(shape)
            for axis, column in enumerate(group, 2):
                own = joint.sum(axis=tuple(a for a in range(2, len(shape)) if a != axis))
                sums[:, self.starts[column] : self.starts[column] + self.sizes[column]] = own.transpose(1, 2, 0)
        return sums

    def groups(self, cells: int) -> list[list[int]]:
        """The columns in groups of at most so many joint cells, unless a column alone has more."""
        found, room = [], 0
        for column in np.argsort(self.sizes, kind="stable").tolist():
            size = int(self.sizes[column])
            if size > room:
                found.append([])
                room = cells
            found[-1].append(column)
            room //= size
        return found

    def halved(self, above: np.ndarray, bins: np.ndarray, node: np.ndarray, values: np.ndarray, total: np.ndarray) -> np.ndarray:
        """The histogram of a level from the one above it. Of two nodes with one parent, only the smaller one's rows are summed."""
        pairs = total[:, -1].reshape(-1, 2)
        small = 2 * np.arange(len(pairs)) + pairs.argmin(axis=1)
        rows = np.flatnonzero(node == small[node >> 1])
        sums = np.empty((len(total), *above.shape[1:]))
        sums[small] = self.histogram(bins.T[:, rows].T, node[rows] >> 1, values.T[:, rows].T, len(pairs))
        rest = above - sums[small]
        rest[rest[..., -1] < 0.5] = 0  # without rows there is nothing left but rounding
        sums[small ^ 1] = rest
        return sums

    def best(self, start: int, sums: np.ndarray, total: np.ndarray, params: BoostParams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each node's best split among the cells from ``start``, where a column begins or categories stand.

        Returns its gain, its cell and the sums of the rows that go right.
        """
        classes, penalty = total.shape[1] // 2, params.l2_leaf_reg + 1e-9
        total, right = total[:, None], sums.copy()
        first = self.first[start : start + sums.shape[1]] - start
        ordered = len(first)
        running = np.cumsum(sums[:, :ordered], axis=1)
        before = running[:, first] - sums[:, first]
        right[:, :ordered] = total - (running - before)
        left = total - right
        worth = lambda s: (s[..., :classes] ** 2 / (np.maximum(s[..., classes:-1], 0) + penalty)).sum(axis=-1)
        gain = worth(left) + worth(right) - worth(total)
        gain[(left[..., -1] < 0.5) | (right[..., -1] < 0.5)] = -1
        best, each = first_best(gain), np.arange(len(gain))
        return gain[each, best], start + best, right[each, best]

    def split(self, tree: int, level: int, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], total: np.ndarray) -> np.ndarray:
        """Give each node of a level the best of the splits ``found`` in parts of the cells; returns the sums of the nodes below, two by two."""
        gains, cells, rights = map(np.stack, zip(*found))
        nodes = 2**level
        best, each = first_best(gains.T), np.arange(nodes)
        useful, cell = gains[best, each] > 1e-9, cells[best, each]
        at = slice(nodes - 1, 2 * nodes - 1)
        self.model.columns[tree, at] = np.where(useful, self.column[cell], 0)
        self.model.cuts[tree, at] = np.where(useful, self.cut[cell], np.iinfo(np.int32).max)
        over = np.where(useful[:, None], rights[best, each], 0)
        return np.stack([total - over, over], axis=1).reshape(2 * nodes, -1)
