"""Boosted trees on labelled tables of any size: tasks add up gradient histograms for each tree level.

Any number of fits grow side by side, level by level, each on tasks of its own,
which keep its rows as blocks of binned values. For every level, tasks sum the
gradients of their blocks by node and bin, the sums are added up in slabs, and each
slab's best splits go to the driver: a few numbers, whatever the rows and columns.
The trees are those of a fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.model.booster import (
    Booster, BoostParams, Layout, border_ranks, by_node, gradients, leaf_of, leaf_values, untrained,
)
from fleetlens.operators.quantiles import ranked_values

#: Trees that tasks apply anew before the blocks are kept again with the scores so far.
REPLAYED = 15
#: Numbers in the part of a histogram that one task adds up; a number's borders stay together.
SLAB = 1 << 18


class Fit(NamedTuple):
    """One of several fits on a table: its settings and columns, and the value of the parting column whose rows it leaves out."""

    params: BoostParams
    numbers: list[str]
    texts: list[str]
    left_out: int | None = None


class Block(NamedTuple):
    """Some rows of one fit: bins by column, classes, and scores after the trees so far."""

    fit: int
    bins: np.ndarray
    truth: np.ndarray
    raw: np.ndarray


Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


class Growth(NamedTuple):
    """What tasks need to know of a fit at some level."""

    params: BoostParams
    #: Splits and leaves of the trees that the blocks' scores don't hold yet.
    trees: list[Tree]
    #: Splits of the tree that grows.
    columns: np.ndarray
    cuts: np.ndarray
    #: Where slabs begin, and the end.
    slabs: list[int]


def _borders(train: DataFrame, numbers: list[str], params: BoostParams) -> dict[str, np.ndarray]:
    """Each number's borders; what reaches the driver is bounded by columns times borders."""
    if not numbers:
        return {}
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").cast("double").alias("value")) for c in numbers]))
    distinct = train.select(pairs.alias("own")).select("own.*").distinct()
    ranked = ranked_values(distinct, ["name"], "value").persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["name"]: r["count"] for r in ranked.groupBy("name").count().collect()}
    wanted = [(c, int(rank)) for c, n in sizes.items() for rank in border_ranks(n, params)]
    found = {c: [] for c in numbers}
    if wanted:
        picked = ranked.join(F.broadcast(train.sparkSession.createDataFrame(wanted, "name string, before long")), ["name", "before"])
        for r in picked.orderBy("name", "before").collect():
            found[r["name"]].append(r["value"])
    ranked.unpersist()
    return {c: np.array(v, float) for c, v in found.items()}


def _untrained(train: DataFrame, label: str, fits: list[Fit], part: str) -> list[Booster]:
    """The models before their first tree. Categories are part of a model and must fit on the driver."""
    kept = lambda fit, value: fit.left_out is None or (value is not None and value != fit.left_out)
    sizes = train.groupBy(part, label).count().collect()
    texts = {c: train.select(part, F.col(f"`{c}`")).where(F.col(f"`{c}`").isNotNull()).distinct().collect() for c in {c: 0 for f in fits for c in f.texts}}
    learnt = {}
    for f in fits:
        learnt.setdefault((f.left_out, f.params.border_count), (f, {}))[1].update(dict.fromkeys(f.numbers))

    def borders(own: tuple[Fit, dict]) -> dict[str, np.ndarray]:
        rows = train if own[0].left_out is None else train.where(F.col(part) != own[0].left_out)
        return _borders(rows, list(own[1]), own[0].params)

    with ThreadPoolExecutor(4) as side_by_side:
        learnt = dict(zip(learnt, side_by_side.map(borders, learnt.values())))
    models = []
    for f in fits:
        classes: dict[str, int] = {}
        for value, name, count in sizes:
            if kept(f, value):
                classes[name] = classes.get(name, 0) + count
        numbers = learnt[f.left_out, f.params.border_count]
        categories = {c: sorted({name for value, name in texts[c] if kept(f, value)}) for c in f.texts}
        models.append(untrained(classes, {c: numbers[c] for c in f.numbers}, categories, f.params))
    return models


def _slabs(layout: Layout, nodes: int) -> list[int]:
    """Where the slabs of a level's histogram begin, and its end. Numbers are cut between columns, categories anywhere."""
    cells = max(1, SLAB // (nodes * (2 * len(layout.model.classes) + 1)))
    edges = [0]
    for at in [*layout.starts[1 : len(layout.model.numbers)], *range(layout.ordered, layout.width, cells), layout.width]:
        if at == layout.width or at - edges[-1] >= cells:
            edges.append(int(at))
    return edges


def fit_distributed(train: DataFrame, label: str, numbers: list[str], texts: list[str], params: BoostParams) -> Booster:
    """Fit on all rows of ``train`` with a label, whatever their number."""
    return fit_side_by_side(train, label, [Fit(params, numbers, texts)])[0]


def fit_side_by_side(train: DataFrame, label: str, fits: list[Fit], part: str | None = None) -> list[Booster]:
    """Fit several models on the rows of ``train`` with a label; a Spark job per tree level serves them all."""
    context = train.sparkSession.sparkContext
    columns = list(dict.fromkeys(c for f in fits for c in [*f.numbers, *f.texts]))
    parted = F.col(part) if part else F.lit(None).cast("int")
    place = F.xxhash64(*[F.col(f"`{c}`") for c in train.columns])
    train = train.where(F.col(label).isNotNull()).select(
        F.col(label).alias("_label"), parted.alias("_part"), place.alias("_place"), *[F.col(f"`{c}`") for c in columns]
    ).persist(StorageLevel.MEMORY_AND_DISK)
    models = _untrained(train, "_label", fits, "_part")
    layouts = [Layout(m) for m in models]
    known = context.broadcast(layouts)

    def bin_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for fit, own in frame.groupby("_fit"):
                model = known.value[fit].model
                truth = pd.Index(model.classes).get_indexer(own["_label"]).astype(np.int32)
                yield pd.DataFrame({"fit": [fit], "bins": [model.binned(own).T.tobytes()], "truth": [truth.tobytes()]})

    def block(row) -> Block:
        truth = np.frombuffer(row["truth"], np.int32)
        return Block(row["fit"], np.frombuffer(row["bins"], np.int32).reshape(-1, len(truth)).T, truth, np.tile(known.value[row["fit"]].model.start, (len(truth), 1)))

    tasks = -(-context.defaultParallelism // len(fits))
    mine = F.explode(F.array(*[F.when(F.lit(True) if f.left_out is None else F.col("_part") != f.left_out, F.lit(i)) for i, f in enumerate(fits)]))
    dealt = train.select("*", mine.alias("_fit")).where("_fit is not null")
    dealt = dealt.repartitionById(tasks * len(fits), (F.col("_fit") * tasks + F.pmod("_place", F.lit(tasks))).cast("int"))
    blocks = dealt.mapInPandas(bin_rows, "fit int, bins binary, truth binary").rdd.map(block).persist(StorageLevel.MEMORY_AND_DISK)
    since, replaced = 0, None
    for tree in range(max(f.params.iterations for f in fits)):
        if tree - since == REPLAYED:
            grown = context.broadcast([_trees(m, since, tree) for m in models])
            replaced, blocks, since = blocks, blocks.map(_moved_on(known, grown)).persist(StorageLevel.MEMORY_AND_DISK), tree
        growing = {i: f.params for i, f in enumerate(fits) if tree < f.params.iterations}
        for level in range(max(p.depth for p in growing.values())):
            state = {
                i: Growth(p, _trees(models[i], since, tree), *models[i].splits(tree, level), _slabs(layouts[i], 2**level))
                for i, p in growing.items() if level < p.depth
            }
            for i, (total, found) in _best_splits(blocks, known, state).items():
                below = layouts[i].split(tree, level, found, total)
                if level + 1 == growing[i].depth:
                    models[i].leaves[tree] = leaf_values(below, growing[i])
        if replaced is not None:
            replaced.unpersist()
            replaced = None
    blocks.unpersist()
    train.unpersist()
    return models


def _trees(model: Booster, first: int, end: int) -> list[Tree]:
    return [(model.columns[t], model.cuts[t], model.leaves[t]) for t in range(first, min(end, len(model.leaves)))]


def _raised(block: Block, trees: list[Tree], numbers: int) -> np.ndarray:
    """A block's scores after further trees."""
    raw = block.raw
    for columns, cuts, leaves in trees:
        raw = raw + leaves[leaf_of(block.bins, columns, cuts, numbers)]
    return raw


def _moved_on(known: Broadcast, grown: Broadcast) -> Callable[[Block], Block]:
    return lambda b: b._replace(raw=_raised(b, grown.value[b.fit], len(known.value[b.fit].model.numbers)))


def _best_splits(blocks: RDD, known: Broadcast, state: dict[int, Growth]) -> dict[int, tuple[np.ndarray, list[tuple]]]:
    """For each fit that grows, the sums of each node of its level and the best splits of each slab of its histogram."""

    def count(own: Iterator[Block]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        sums: dict[int, np.ndarray] = {}
        for b in own:
            if b.fit in state:
                grows, layout = state[b.fit], known.value[b.fit]
                numbers, nodes = len(layout.model.numbers), len(grows.columns) + 1
                values = gradients(_raised(b, grows.trees, numbers), np.eye(len(layout.model.classes))[b.truth])
                node = leaf_of(b.bins, grows.columns, grows.cuts, numbers)
                found = np.concatenate([by_node(node, values, nodes)[:, None], layout.histogram(b.bins, node, values, nodes)], axis=1)
                sums[b.fit] = sums[b.fit] + found if b.fit in sums else found
        for fit, found in sums.items():
            slabs = state[fit].slabs
            for start, end in zip(slabs, slabs[1:]):
                yield (fit, start), np.concatenate([found[:, :1], found[:, 1 + start : 1 + end]], axis=1)

    def best(slab: tuple[tuple[int, int], np.ndarray]) -> tuple[int, int, np.ndarray, tuple]:
        (fit, start), sums = slab
        total = sums[:, 0]
        return fit, start, total, known.value[fit].best(start, sums[:, 1:], total, state[fit].params)

    tasks = min(blocks.getNumPartitions(), sum(len(s.slabs) - 1 for s in state.values()))
    found: dict[int, tuple[np.ndarray, list[tuple]]] = {}
    for fit, _, total, split in sorted(blocks.mapPartitions(count).reduceByKey(np.add, tasks).map(best).collect(), key=lambda r: r[:2]):
        found.setdefault(fit, (total, []))[1].append(split)
    return found
